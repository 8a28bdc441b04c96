"""Standalone queries that build each star schema model from a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from trialstar.operators.checks import run_checks
from trialstar.plans.star import bridges, dimensions
from trialstar.plans.star.expectations import WAREHOUSE_CHECKS
from trialstar.plans.star.fact import trial_fact
from trialstar.plans.star.models import FACT
from trialstar.plans.star.staging import stage_trials
from trialstar.session import run_concurrently
from trialstar.sources.tables import read_table, read_tables


def stg_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw record with its date strings parsed into validated dates."""
    return stage_trials(read_table(spark, data_dir, "raw_trials"))


def int_condition_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw condition name with its normalized name."""
    raw, condition_map = read_tables(spark, data_dir, "raw_trials", "condition_map")
    return dimensions.normalized_conditions(raw, condition_map)


def dim_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the status dimension, with labels and outcome flags."""
    return dimensions.status_dimension(read_table(spark, data_dir, "raw_trials")).frame


def dim_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the phase dimension."""
    return dimensions.phase_dimension(read_table(spark, data_dir, "raw_trials")).frame


def dim_sponsor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sponsor dimension: one row per class and name."""
    return dimensions.sponsor_dimension(read_table(spark, data_dir, "raw_trials")).frame


def dim_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the condition dimension: one row per raw name, with its normalized name."""
    return dimensions.condition_dimension(
        int_condition_normalized(spark, data_dir)
    ).frame


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country dimension."""
    return dimensions.country_dimension(read_table(spark, data_dir, "raw_trials")).frame


def dim_intervention_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the intervention type dimension."""
    return dimensions.intervention_dimension(
        read_table(spark, data_dir, "raw_trials")
    ).frame


def fct_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: every record with its dimension keys, outcome flags and durations."""
    raw = read_table(spark, data_dir, "raw_trials")
    statuses, sponsors = run_concurrently(
        spark,
        lambda: dimensions.status_dimension(raw),
        lambda: dimensions.sponsor_dimension(raw),
    )
    return trial_fact(stage_trials(raw), statuses, sponsors)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension and check referential integrity for the fact table's four date keys."""
    tables = {
        "dim_date": dimensions.date_dimension(spark),
        FACT: fct_trials(spark, data_dir),
    }
    date_key_checks = [
        check for check in WAREHOUSE_CHECKS if check.key.table == "dim_date"
    ]
    if failed := run_checks(tables, date_key_checks).where("NOT passed").collect():
        raise ValueError(f"the calendar does not fit the fact: {failed}")
    return tables["dim_date"]


def brg_trial_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table between trials and their phases."""
    raw = read_table(spark, data_dir, "raw_trials")
    return bridges.PHASE_BRIDGE.build(raw, dimensions.phase_dimension(raw))


def brg_trial_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table between trials and their conditions, with normalized names."""
    conditions = dimensions.condition_dimension(
        int_condition_normalized(spark, data_dir)
    )
    return bridges.CONDITION_BRIDGE.build(
        read_table(spark, data_dir, "raw_trials"), conditions
    )


def brg_trial_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table between trials and their countries."""
    raw = read_table(spark, data_dir, "raw_trials")
    return bridges.COUNTRY_BRIDGE.build(raw, dimensions.country_dimension(raw))


def brg_trial_intervention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table between trials and their intervention types."""
    raw = read_table(spark, data_dir, "raw_trials")
    return bridges.INTERVENTION_BRIDGE.build(
        raw, dimensions.intervention_dimension(raw)
    )
