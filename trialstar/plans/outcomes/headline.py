"""Summary metrics across all trials. Records are not deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, when, year

from trialstar.functions.outcomes import (
    concluded_rates,
    count_outcomes,
    has_status,
    is_completed,
    outcome_rates,
    percent,
)
from trialstar.functions.text import lookup_label
from trialstar.functions.trials import has_sponsor
from trialstar.operators.ordering import number_rows
from trialstar.plans.star.fact import duration_days
from trialstar.vocabulary import SPONSOR_CLASS_LABELS, STATUS_LABELS, UNKNOWN


def overview_metrics(duration: Column | None = None) -> list[Column]:
    """Return aggregate expressions for record count, mean enrollment and mean ``duration``.

    By default, duration is computed from the staged dates of completed records only.
    """
    if duration is None:
        duration = when(is_completed(), duration_days())
    return [
        count("*").alias("total_trials"),
        F.round(avg("enrollment_count")).alias("avg_enrollment"),
        F.round(avg(duration)).alias("avg_duration_days"),
    ]


def overview(staged: DataFrame) -> DataFrame:
    """Return one row of :func:`overview_metrics` for staged or fact records that have a status."""
    return staged.where(has_status()).agg(*overview_metrics())


def global_rates(trials: DataFrame) -> DataFrame:
    """Return one row of outcome rates over all trials and over concluded trials."""
    counts = trials.where(has_status()).agg(*count_outcomes())
    return counts.withColumns(outcome_rates() | concluded_rates())


def status_distribution(trials: DataFrame) -> DataFrame:
    """Count trials per status label, ranked by descending count."""
    status_counts = (
        trials.where(has_status())
        .groupBy(lookup_label("overall_status", STATUS_LABELS).alias("status_label"))
        .agg(count("*").alias("n_trials"))
    )
    return number_rows(status_counts, [desc("n_trials"), "status_label"], "sort_order")


def yearly_trend(staged: DataFrame) -> DataFrame:
    """Compute outcome rates by start year.

    Ongoing trials bias the completion rates of recent years downward. The rates over concluded
    trials correct for that.
    """
    return (
        staged.where(has_status())
        .groupBy(year("start_date").alias("start_year"))
        .agg(*count_outcomes())
        .where(col("start_year").isNotNull())
        .withColumns(outcome_rates() | concluded_rates())
    )


def sponsor_coverage(trials: DataFrame) -> DataFrame:
    """Return one row with the comparable sponsor classes' coverage and a breakdown of the rest."""
    sponsor_class = col("lead_sponsor_class")
    is_listed = sponsor_class.isin(*SPONSOR_CLASS_LABELS, UNKNOWN)
    counts = trials.agg(
        count("*").alias("total"),
        count_if(sponsor_class.isin(*SPONSOR_CLASS_LABELS)).alias("classified"),
        count_if(sponsor_class == UNKNOWN).alias("unknown_class"),
        count_if(~has_sponsor()).alias("missing_class"),
        count_if(has_sponsor() & ~is_listed).alias("unlisted_class"),
    )
    return counts.withColumn("coverage_pct", percent("classified", "total", decimals=2))
