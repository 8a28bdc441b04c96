"""Outcome analysis queries, each reading from a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trialstar.functions.lists import COUNTRIES, INTERVENTION_TYPES, PHASES
from trialstar.functions.trials import enrollment_band
from trialstar.plans.outcomes import (
    by_condition,
    geography,
    headline,
    sections,
    tie_out,
)
from trialstar.plans.outcomes.activity import monthly_activity
from trialstar.plans.outcomes.cube import filter_cube
from trialstar.plans.outcomes.dashboard import dashboard
from trialstar.plans.outcomes.report import completion_spread
from trialstar.plans.outcomes.sponsors import scorecard
from trialstar.plans.outcomes.tallies import (
    tally,
    count_condition_outcomes,
    count_list_outcomes,
)
from trialstar.plans.star.dimensions import date_dimension
from trialstar.plans.star.models import build_models
from trialstar.plans.star.staging import stage_trials
from trialstar.sources.tables import read_table, read_tables


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trial count, mean enrollment and mean duration of completed trials."""
    return headline.overview(stage_trials(read_table(spark, data_dir, "raw_trials")))


def kpi_global_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completion and abandonment rates over all trials and over concluded trials."""
    return headline.global_rates(read_table(spark, data_dir, "raw_trials"))


def kpi_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trials per status label."""
    return headline.status_distribution(read_table(spark, data_dir, "raw_trials"))


def kpi_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome rates by start year, both unadjusted and adjusted for ongoing trials."""
    return headline.yearly_trend(
        stage_trials(read_table(spark, data_dir, "raw_trials"))
    )


def monthly_trial_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records started, ended and registered in each calendar month."""
    return monthly_activity(
        read_table(spark, data_dir, "raw_trials"), date_dimension(spark)
    )


def sponsor_class_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trials inside and outside the comparable sponsor classes."""
    return headline.sponsor_coverage(read_table(spark, data_dir, "raw_trials"))


def rates_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome rates for the four main phases."""
    counts = count_list_outcomes(read_table(spark, data_dir, "raw_trials"), PHASES)
    return sections.phase_section(counts).withColumnRenamed("label", "phase_label")


def rates_by_sponsor_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome rates for the seven comparable sponsor classes."""
    counts = tally(read_table(spark, data_dir, "raw_trials"), col("lead_sponsor_class"))
    return sections.sponsor_section(counts).withColumnRenamed(
        "label", "sponsor_class_label"
    )


def rates_by_intervention_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome rates by intervention type."""
    counts = count_list_outcomes(
        read_table(spark, data_dir, "raw_trials"), INTERVENTION_TYPES
    )
    return sections.intervention_section(counts).withColumnRenamed(
        "label", "intervention_name"
    )


def rates_by_enrollment_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome rates by enrollment band."""
    counts = tally(read_table(spark, data_dir, "raw_trials"), enrollment_band())
    return sections.enrollment_section(counts).withColumnRenamed("label", "band")


def top_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome rates for the five most common medical conditions with enough trials."""
    raw, condition_map = read_tables(spark, data_dir, "raw_trials", "condition_map")
    section = sections.condition_section(
        count_condition_outcomes(raw, condition_map), raw.count()
    )
    return section.withColumnRenamed("label", "condition_name")


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome rates of the ten countries that host the most trials."""
    counts = count_list_outcomes(read_table(spark, data_dir, "raw_trials"), COUNTRIES)
    return sections.country_section(counts).withColumnRenamed("label", "country_name")


def major_country_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome rates and trial shares for countries that meet the support threshold."""
    return geography.major_countries(read_table(spark, data_dir, "raw_trials"))


def country_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the status distribution per country."""
    return geography.status_mix(read_table(spark, data_dir, "raw_trials"))


def conditions_most_abandoned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the well-represented medical conditions by their number of abandoned trials."""
    raw, condition_map = read_tables(spark, data_dir, "raw_trials", "condition_map")
    return by_condition.most_abandoned(raw, condition_map)


def condition_outcomes_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outcomes per condition over distinct trials."""
    raw, condition_map = read_tables(spark, data_dir, "raw_trials", "condition_map")
    return by_condition.distinct_trial_outcomes(raw, condition_map)


def condition_country_crossfilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outcomes per condition and country over distinct trials."""
    raw, condition_map = read_tables(spark, data_dir, "raw_trials", "condition_map")
    return by_condition.outcomes_by_country(raw, condition_map)


def factor_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the six factors by the range of their completion rates."""
    raw, condition_map = read_tables(spark, data_dir, "raw_trials", "condition_map")
    return completion_spread(raw, condition_map)


def outcome_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outcomes for every combination of the year, sponsor, size and phase filters."""
    return filter_cube(stage_trials(read_table(spark, data_dir, "raw_trials")))


def sponsor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sponsor's outcomes, typical enrollment and ranking within its class."""
    return scorecard(read_table(spark, data_dir, "raw_trials"))


def dashboard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fifteen measures for every chart category on the dashboard's three pages."""
    raw, condition_map = read_tables(spark, data_dir, "raw_trials", "condition_map")
    return dashboard(build_models(stage_trials(raw), condition_map))
