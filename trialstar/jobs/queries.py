"""Dry-run wrappers that execute each batch job against a directory of source tables.

Each job writes to a new path in the shared scratch directory, so live tables are never modified.
Use the CLI to run the same jobs with custom locations.
"""

from pyspark.sql import DataFrame, SparkSession

from trialstar.jobs import incremental, learning, repairs, reports
from trialstar.jobs.mapping_upkeep import apply_proposals
from trialstar.jobs.refresh import refresh
from trialstar.jobs.star_refresh import summarize_keys_by_trial, refresh_star
from trialstar.plans.extraction.details import purpose_outcomes
from trialstar.plans.star import dimensions
from trialstar.plans.star.fact import trial_fact
from trialstar.plans.star.models import FACT, Models, build_models
from trialstar.plans.star.staging import stage_trials
from trialstar.session import run_concurrently, make_scratch_path
from trialstar.sources import raw_csv
from trialstar.sources.catalog import Schema, parquet_table_identifier
from trialstar.sources.tables import read_table, read_tables, table_path


def write_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw records as CSV, and return the data lines as read back from the files."""
    path = raw_csv.write_csv(
        read_table(spark, data_dir, "raw_trials"), make_scratch_path(spark, "csv")
    )
    return (
        raw_csv.read_lines(spark, path)
        .select("line_text")
        .where(raw_csv.is_data_line())
    )


def refresh_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, test and export the marts from landed API pages, and return counts and headline rates."""
    return refresh(
        table_path(data_dir, "api_pages"),
        read_table(spark, data_dir, "condition_map"),
        Schema.scratch(spark, "marts"),
        make_scratch_path(spark, "export"),
    )


def dedupe_raw_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one record per trial, and return each with its copy and version counts."""
    return repairs.dedupe(
        read_table(spark, data_dir, "raw_trials"), make_scratch_path(spark, "dedupe")
    )


def quarantine_failing_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that fail validation, and return one row per rule violation."""
    raw = read_table(spark, data_dir, "raw_trials")
    return repairs.quarantine(raw, make_scratch_path(spark, "quarantine"))


def backfill_primary_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing primary purposes from the API pages, and report outcomes by purpose."""
    raw, pages = read_tables(spark, data_dir, "raw_trials", "api_pages")
    return purpose_outcomes(
        repairs.backfill_purpose(raw, pages, make_scratch_path(spark, "backfill"))
    )


def upsert_trial_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the updates into a stored copy of the raw table, and return that table."""
    raw, updates = read_tables(spark, data_dir, "raw_trials", "trial_updates")
    return incremental.upsert(raw, updates, make_scratch_path(spark, "upsert"))


def refresh_bridges_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add and remove the bridge links of updated trials, and return those changes."""
    raw, updates = read_tables(spark, data_dir, "raw_trials", "trial_updates")
    return incremental.refresh_links(raw, updates, make_scratch_path(spark, "links"))


def refresh_star_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the updates to the stored marts, and return each trial's resulting foreign keys."""
    sources = read_tables(
        spark, data_dir, "raw_trials", "trial_updates", "condition_map"
    )
    return summarize_keys_by_trial(
        refresh_star(*sources, make_scratch_path(spark, "star"))
    )


def extend_sponsor_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new sponsors to the sponsor dimension, preserving existing surrogate keys."""
    raw, updates = read_tables(spark, data_dir, "raw_trials", "trial_updates")
    dimension = incremental.extend_sponsors(
        raw, updates, make_scratch_path(spark, "sponsors")
    )
    return dimension.drop("sponsor_class_label")


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each trial's status history as validity periods."""
    updates = read_table(spark, data_dir, "trial_updates")
    return incremental.rebuild_status_history(
        updates, make_scratch_path(spark, "history")
    )


def suggest_condition_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose mappings between near-duplicate spellings, and write them in the mapping's format."""
    raw = read_table(spark, data_dir, "raw_trials")
    return learning.suggest_mapping(raw, make_scratch_path(spark, "proposals"))


def apply_condition_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the proposed mappings, and return each condition's outcome counts before and after."""
    sources = read_tables(spark, data_dir, "raw_trials", "condition_map")
    return apply_proposals(
        *sources, Schema.scratch(spark, "marts"), make_scratch_path(spark, "upkeep")
    )


def learned_condition_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the mapping, predict names for unmapped spellings, and report held-out accuracy."""
    raw, condition_map = read_tables(spark, data_dir, "raw_trials", "condition_map")
    return learning.match_conditions(
        raw, condition_map, make_scratch_path(spark, "matcher")
    )


def abandonment_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the abandonment risk of newer trials, and report the ROC AUC."""
    raw = read_table(spark, data_dir, "raw_trials")
    return learning.score_risks(raw, make_scratch_path(spark, "risks"))


def duration_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the duration of newer trials, and report the model and median baseline errors."""
    raw = read_table(spark, data_dir, "raw_trials")
    return learning.forecast_durations(raw, make_scratch_path(spark, "durations"))
