"""The analysis scope: trials that started within the date window and are in a main phase."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, try_divide

from trialstar.functions.dates import parse_partial_date
from trialstar.functions.outcomes import is_completed
from trialstar.functions.text import default_if_empty
from trialstar.settings import DEFAULTS, Settings
from trialstar.vocabulary import MAIN_PHASES, NONE_LABEL


def in_scope(settings: Settings = DEFAULTS) -> Column:
    """Return whether a raw record is in scope. The date predicate applies to every phase."""
    return parse_partial_date("start_date", settings.window).isNotNull() & _lists_phase(
        MAIN_PHASES
    )


def precedence_impact(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Measure how an unparenthesized scope filter changes record counts and completion rates.

    ``date AND 1 OR 2 OR 3 OR 4`` applies the date predicate to the first phase only, so the other
    phases pass regardless of start date. This *loose* scope is compared with the *strict* scope
    for each sponsor class.
    """
    is_strict = col("is_strict")
    loose_trials = raw.withColumn("is_strict", in_scope(settings)).where(
        is_strict | _lists_phase(MAIN_PHASES[1:])
    )
    strict_total = count_if(is_strict)
    loose_total = count("*")
    return loose_trials.groupBy(
        default_if_empty("lead_sponsor_class", NONE_LABEL).alias("sponsor_class")
    ).agg(
        strict_total.alias("strict_total"),
        loose_total.alias("loose_total"),
        (loose_total - strict_total).alias("leaked"),
        try_divide(count_if(is_strict & is_completed()), strict_total).alias(
            "strict_rate"
        ),
        (count_if(is_completed()) / loose_total).alias("loose_rate"),
    )


def _lists_phase(codes: Sequence[str]) -> Column:
    return col("phases").rlike(
        rf"(?:\A|\|)\p{{Zs}}*+(?:{'|'.join(codes)})\p{{Zs}}*+(?:\||\z)"
    )
