"""Extraction audit and nested field queries, each reading from a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from trialstar.plans.extraction import details, runs
from trialstar.sources.tables import read_table, read_tables


def extract_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile expected and saved study counts for each run."""
    return runs.count_audit(read_table(spark, data_dir, "api_pages"))


def extract_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's resume point and the number of fetches a restart would repeat."""
    pages, checkpoints = read_tables(
        spark, data_dir, "api_pages", "extract_checkpoints"
    )
    return runs.resume_points(pages, checkpoints)


def page_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each run's pages in pagination order and identify those after a missing page."""
    return runs.page_chains(read_table(spark, data_dir, "api_pages"))


def sites_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trial sites per country from the nested API pages."""
    return details.site_counts(read_table(spark, data_dir, "api_pages"))


def unpack_disposition_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's disposition events JSON into one row per event."""
    return details.disposition_events(read_table(spark, data_dir, "raw_trials"))


def stop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count abandoned trials by reason, with the average days from start to abandonment."""
    return details.abandonment_reasons(read_table(spark, data_dir, "raw_trials"))
