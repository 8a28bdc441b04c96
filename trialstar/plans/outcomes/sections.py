"""Report sections that filter each factor's outcome counts, add rates and assign a sort order.

A section has the columns of its input counts, followed by ``c_pct``, ``a_pct`` and ``sort_order``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, asc, col, desc, lit

from trialstar.functions.outcomes import outcome_rates
from trialstar.functions.text import lookup_label
from trialstar.functions.trials import is_medical_condition
from trialstar.operators.ordering import (
    Order,
    number_rows_single_partition,
    number_rows,
)
from trialstar.operators.reshape import union_all
from trialstar.settings import DEFAULTS, Settings
from trialstar.vocabulary import (
    ENROLLMENT_BANDS,
    MAIN_PHASES,
    PHASE_LABELS,
    SPONSOR_CLASS_LABELS,
)


def phase_section(counts: DataFrame) -> DataFrame:
    """Build the section for the four main phases, in phase order."""
    section = _ordered_section(counts.where(col("label").isin(*MAIN_PHASES)), ["label"])
    return section.withColumn("label", lookup_label("label", PHASE_LABELS))


def sponsor_section(counts: DataFrame) -> DataFrame:
    """Build the section for the seven comparable sponsor classes, by descending trial count."""
    comparable = counts.where(col("label").isin(*SPONSOR_CLASS_LABELS))
    labelled = comparable.withColumn(
        "label", lookup_label("label", SPONSOR_CLASS_LABELS)
    )
    return _ordered_section(labelled, _largest_first())


def intervention_section(counts: DataFrame) -> DataFrame:
    """Build the section for all intervention types (unbounded), by descending trial count."""
    return number_rows(
        counts.withColumns(outcome_rates()), _largest_first(), "sort_order"
    )


def enrollment_section(counts: DataFrame) -> DataFrame:
    """Build the section for the six enrollment bands, by ascending enrollment."""
    band_position = array_position(lit(list(ENROLLMENT_BANDS)), col("label"))
    return _ordered_section(counts.where(col("label").isNotNull()), [band_position])


def condition_section(
    counts: DataFrame, n_records: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the section for the top :func:`well_represented_conditions` by trial count."""
    return _top_section(
        well_represented_conditions(counts, n_records, settings),
        settings.top_conditions,
    )


def country_section(counts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the section for the top countries by trial count."""
    return _top_section(counts, settings.top_countries)


def well_represented_conditions(
    counts: DataFrame, n_records: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep medical conditions with enough support, given ``n_records``, for reliable rates."""
    has_min_support = col("total") >= settings.group_support.threshold(n_records)
    return counts.where(has_min_support & is_medical_condition("label"))


def all_sections(
    counts_by_factor: Mapping[str, DataFrame],
    n_records: int,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build and union the six sections, using each factor's key as its ``section_name``."""
    sections = {
        "phase": phase_section(counts_by_factor["phase"]),
        "sponsor": sponsor_section(counts_by_factor["sponsor"]),
        "intervention": intervention_section(counts_by_factor["intervention"]),
        "enrollment": enrollment_section(counts_by_factor["enrollment"]),
        "condition": condition_section(
            counts_by_factor["condition"], n_records, settings
        ),
        "country": country_section(counts_by_factor["country"], settings),
    }
    return union_all(
        section.select(lit(name).alias("section_name"), "*")
        for name, section in sections.items()
    )


def _largest_first() -> list[Column]:
    return [desc("total"), asc("label")]


def _top_section(counts: DataFrame, top_n: int) -> DataFrame:
    return _ordered_section(
        counts.orderBy(*_largest_first()).limit(top_n), _largest_first()
    )


def _ordered_section(counts: DataFrame, order: Order) -> DataFrame:
    return number_rows_single_partition(
        counts.withColumns(outcome_rates()), order, "sort_order"
    )
