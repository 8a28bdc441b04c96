"""Dimension tables. Surrogate keys are consecutive integers from 1, assigned in value order.

Keys therefore shift when new values arrive, so the fact and bridge tables must be rebuilt as well.
Dimensions with surrogate keys include their measured size, which determines the join strategy.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    date_add,
    date_format,
    dayofmonth,
    dayofweek,
    lit,
    month,
    quarter,
    weekday,
    year,
)

from trialstar.functions.lists import (
    CONDITIONS,
    COUNTRIES,
    INTERVENTION_TYPES,
    PHASES,
    ListColumn,
)
from trialstar.functions.outcomes import outcome_flags
from trialstar.functions.text import lookup_label
from trialstar.functions.trials import SPONSOR_KEY, has_sponsor, sponsor_name
from trialstar.operators.checkpoints import Measured
from trialstar.operators.ordering import Order, number_rows_measured
from trialstar.operators.reshape import explode_entries
from trialstar.plans.conditions.mapping import SPELLING, TARGET, normalize
from trialstar.settings import DEFAULTS, Settings
from trialstar.vocabulary import (
    MAIN_PHASES,
    PHASE_LABELS,
    SPONSOR_CLASS_LABELS,
    STATUS_LABELS,
)


def date_dimension(spark: SparkSession, settings: Settings = DEFAULTS) -> DataFrame:
    """Build one row per calendar day. ``day_of_week`` ranges from 0 (Sunday) to 6 (Saturday)."""
    start_date = settings.calendar.first
    end_date = settings.calendar.last
    day = date_add(lit(start_date), col("id").cast("int"))
    return spark.range(0, (end_date - start_date).days + 1, numPartitions=1).select(
        day.alias("date_id"),
        year(day).alias("year"),
        month(day).alias("month"),
        dayofmonth(day).alias("day"),
        quarter(day).alias("quarter"),
        (dayofweek(day) - 1).alias("day_of_week"),
        date_format(day, "yyyy-MM").alias("year_month"),
        date_format(day, "MMMM yyyy").alias("month_name"),
        (weekday(day) < 5).alias("is_weekday"),
    )


def status_dimension(trials: DataFrame) -> Measured:
    """Build the status dimension with labels and non-null outcome flags. A null status sorts last."""
    codes = trials.select(col("overall_status").alias("status_code")).distinct()
    return _with_surrogate_keys(
        label_statuses(codes), [asc_nulls_last("status_code")], "status_id"
    )


def label_statuses(statuses: DataFrame) -> DataFrame:
    """Add the label and the outcome flags of each ``status_code``."""
    flags = outcome_flags("status_code")
    return statuses.select(
        "*",
        lookup_label("status_code", STATUS_LABELS).alias("status_label"),
        *(coalesce(flag, lit(False)).alias(name) for name, flag in flags.items()),
    )


def sponsor_dimension(trials: DataFrame) -> Measured:
    """Build the sponsor dimension from the sponsors that have a class.

    Missing names are filled before deduplication. Otherwise, a sponsor whose real name matches the
    placeholder could appear twice, and the join would duplicate its trials in the fact table.
    """
    sponsors = (
        trials.where(has_sponsor())
        .select("lead_sponsor_class", sponsor_name())
        .distinct()
    )
    return _with_surrogate_keys(label_sponsors(sponsors), SPONSOR_KEY, "sponsor_id")


def label_sponsors(sponsors: DataFrame) -> DataFrame:
    """Add the label of each sponsor's class."""
    label = lookup_label("lead_sponsor_class", SPONSOR_CLASS_LABELS)
    return sponsors.withColumn("sponsor_class_label", label)


def phase_dimension(trials: DataFrame) -> Measured:
    """Build the phase dimension from distinct codes, with labels and a flag for the four main phases."""
    phases = label_phases(_distinct_entries(trials, PHASES, "phase_code"))
    return _with_surrogate_keys(phases, ["phase_code"], "phase_id")


def label_phases(phases: DataFrame) -> DataFrame:
    """Add the label and the main phase flag of each ``phase_code``."""
    return phases.withColumns(
        {
            "phase_label": lookup_label("phase_code", PHASE_LABELS),
            "is_main_phase": col("phase_code").isin(*MAIN_PHASES),
        }
    )


def country_dimension(trials: DataFrame) -> Measured:
    """Build the country dimension from the distinct countries in ``trials``."""
    countries = _distinct_entries(trials, COUNTRIES, "country_name")
    return _with_surrogate_keys(countries, ["country_name"], "country_id")


def intervention_dimension(trials: DataFrame) -> Measured:
    """Build the intervention type dimension from the distinct types in ``trials``."""
    types = _distinct_entries(trials, INTERVENTION_TYPES, "intervention_name")
    return _with_surrogate_keys(types, ["intervention_name"], "intervention_type_id")


def normalized_conditions(trials: DataFrame, condition_map: DataFrame) -> DataFrame:
    """Return each distinct raw condition name with its normalized name."""
    raw_names = (
        explode_entries(trials, CONDITIONS, SPELLING).select(SPELLING).distinct()
    )
    return normalize(raw_names, condition_map, TARGET)


def condition_dimension(normalized: DataFrame) -> Measured:
    """Build the condition dimension. Raw names that share a normalized name get consecutive keys."""
    return _with_surrogate_keys(
        normalized.select(SPELLING, TARGET), [TARGET, SPELLING], "condition_id"
    )


def _distinct_entries(trials: DataFrame, list_col: ListColumn, name: str) -> DataFrame:
    # These lists have low cardinality, so deduplicate first to explode each one only once.
    return explode_entries(
        trials.select(list_col.name).distinct(), list_col, name
    ).distinct()


def _with_surrogate_keys(members: DataFrame, order_by: Order, key_col: str) -> Measured:
    return number_rows_measured(members, order_by, key_col).select(
        key_col, *members.columns
    )
