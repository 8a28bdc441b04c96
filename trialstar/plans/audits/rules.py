"""Row-level validation of raw records against the rules behind the warehouse's data tests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, explode, lit, split, when

from trialstar.functions.dates import days_between, parse_partial_date
from trialstar.functions.outcomes import has_status
from trialstar.functions.trials import has_id, has_sponsor
from trialstar.operators.lookup import lookup
from trialstar.plans.audits.repeats import duplicate_ids
from trialstar.settings import DEFAULTS, Settings


def violated_rules(
    n_copies: Column | None = None, settings: Settings = DEFAULTS
) -> Column:
    """Return the comma-separated names of the rules a record violates, or ``''`` if it is valid.

    Args:
        n_copies: The number of records with this record's ID. Omit to skip the uniqueness check.
    """
    rules = {
        "id_null": ~has_id(),
        "id_repeated": lit(False) if n_copies is None else n_copies > 1,
        "status_null": ~has_status(),
        "sponsor_missing": ~has_sponsor(),
        "start_date_null": parse_partial_date("start_date", settings.window).isNull(),
        "duration_negative": _duration(settings) < 0,
        "enrollment_negative": col("enrollment_count") < 0,
    }
    return concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in rules.items())
    )


def validate_records(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``broken_rules`` and ``n_copies`` (null unless the ID is duplicated) to each record."""
    with_counts = lookup(raw, duplicate_ids(raw), "nct_id")
    return with_counts.withColumn(
        "broken_rules", violated_rules(col("n_copies"), settings)
    )


def rule_failures(validated: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per record and violated rule, with the offending numeric value, if any."""
    rule = col("rule_name")
    bad_value = (
        when(rule == "id_repeated", col("n_copies"))
        .when(rule == "duration_negative", _duration(settings))
        .when(rule == "enrollment_negative", col("enrollment_count"))
    )
    return (
        validated.where(col("broken_rules") != "")
        .withColumn("rule_name", explode(split("broken_rules", ",")))
        .select("nct_id", rule, bad_value.alias("bad_value"))
    )


def _duration(settings: Settings) -> Column:
    start, end = (
        parse_partial_date(name, settings.window)
        for name in ("start_date", "completion_date")
    )
    return days_between(start, end)
