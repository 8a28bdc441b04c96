"""Raw table audit queries, each run against a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from trialstar.functions.trials import has_sponsor, sponsor_name
from trialstar.operators.variants import spelling_variants
from trialstar.plans.audits import profiles, scope
from trialstar.plans.star.staging import stage_trials
from trialstar.sources.tables import read_table


def scope_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trials that started within the date window and are in one of the four main phases."""
    in_scope_trials = read_table(spark, data_dir, "raw_trials").where(scope.in_scope())
    return stage_trials(in_scope_trials).select(
        "nct_id", "start_date", "phases", "overall_status"
    )


def scope_precedence_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how an unparenthesized scope filter would inflate counts per sponsor class."""
    return scope.precedence_impact(read_table(spark, data_dir, "raw_trials"))


def date_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dates that staging keeps, imputes or drops, by reason."""
    return profiles.profile_dates(read_table(spark, data_dir, "raw_trials"))


def list_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the malformed lists and invalid elements that would distort the bridge tables."""
    return profiles.profile_lists(read_table(spark, data_dir, "raw_trials"))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw columns and flag those that the extract never populates."""
    return profiles.profile_columns(read_table(spark, data_dir, "raw_trials"))


def sponsor_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sponsor names within a class that differ only in case, spacing or punctuation."""
    raw = read_table(spark, data_dir, "raw_trials")
    sponsors = raw.where(has_sponsor()).select("lead_sponsor_class", sponsor_name())
    return spelling_variants(sponsors, "sponsor_name", "lead_sponsor_class")
