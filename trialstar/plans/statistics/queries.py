"""Standalone queries that run each statistical analysis on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from trialstar.plans.star.staging import stage_trials
from trialstar.plans.statistics import (
    bootstrap,
    comparisons,
    odds,
    shrinkage,
    sketches,
    timing,
)
from trialstar.sources.tables import read_table, read_tables


def industry_completion_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare industry's completion rate with that of each other class, with a confidence interval."""
    return comparisons.industry_gap(read_table(spark, data_dir, "raw_trials"))


def enrollment_completion_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson and Spearman correlations between enrollment and completion."""
    return comparisons.size_correlation(read_table(spark, data_dir, "raw_trials"))


def actual_duration_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the warehouse's mean duration with the mean based on actual dates, by start year."""
    return timing.compute_duration_bias(read_table(spark, data_dir, "raw_trials"))


def outcome_incidence_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative incidence of each outcome by month since start, per sponsor class."""
    return timing.compute_incidence_curves(read_table(spark, data_dir, "raw_trials"))


def approx_distinct_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of trials, sponsors and raw condition names per country."""
    return sketches.distinct_by_country(read_table(spark, data_dir, "raw_trials"))


def approx_size_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate enrollment and duration quantiles per sponsor class."""
    return sketches.size_and_duration_quantiles(
        stage_trials(read_table(spark, data_dir, "raw_trials"))
    )


def approx_frequent_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find the conditions that account for at least 0.5% of all entries."""
    raw, condition_map = read_tables(spark, data_dir, "raw_trials", "condition_map")
    return sketches.frequent_conditions(raw, condition_map)


def bootstrap_enrollment_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bootstrap confidence intervals for mean enrollment per sponsor class."""
    return bootstrap.enrollment_intervals(read_table(spark, data_dir, "raw_trials"))


def abandonment_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute abandonment odds ratios for each factor, controlling for the other five."""
    raw, condition_map = read_tables(spark, data_dir, "raw_trials", "condition_map")
    return odds.odds_ratios(raw, condition_map)


def shrunken_sponsor_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink sponsor abandonment rates toward the class rate to stabilize them for small sponsors."""
    return shrinkage.shrunken_rates(read_table(spark, data_dir, "raw_trials"))
