"""Queries on the update feed. Each reads from a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from trialstar.plans.updates import changes, history
from trialstar.sources.tables import read_table, read_tables


def reextraction_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which trials the updates add or change, and which columns changed."""
    raw, updates = read_tables(spark, data_dir, "raw_trials", "trial_updates")
    return changes.detect_changed_columns(raw, updates)


def update_orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming values that are missing from the current fact and dimension tables."""
    raw, updates = read_tables(spark, data_dir, "raw_trials", "trial_updates")
    return changes.find_orphan_values(raw, updates)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between each pair of trial statuses, such as suspended to recruiting."""
    periods = history.build_status_periods(read_table(spark, data_dir, "trial_updates"))
    return history.count_status_transitions(periods)
