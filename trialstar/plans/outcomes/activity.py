"""Registry activity over time, across all four roles of the date dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trialstar.functions.aggregates import sum_where
from trialstar.functions.dates import parse_partial_date
from trialstar.schemas import DATE_TEXT_COLUMNS

# Maps each date column to its milestone count column.
_MILESTONES = {
    "start_date": "started",
    "primary_completion_date": "primary_ended",
    "completion_date": "ended",
    "study_first_posted_date": "posted",
}


def monthly_activity(raw: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Count the records reaching each milestone per month, including months with no activity.

    Covers the full date dimension, not just the analysis window. As with the outcome rates,
    records are not deduplicated. Counts are pre-aggregated by day, so the date dimension is joined
    once, against daily counts instead of individual records.
    """
    parsed = raw.withColumns(
        {name: parse_partial_date(name) for name in DATE_TEXT_COLUMNS}
    )
    per_day = parsed.unpivot([], list(_MILESTONES), "role", "date_id").groupBy(
        "date_id", "role"
    )
    milestone_counts = (
        sum_where(col("role") == role, "count").alias(milestone)
        for role, milestone in _MILESTONES.items()
    )
    daily_counts = dim_date.join(per_day.count(), "date_id", "left")
    return daily_counts.groupBy("year_month", "month_name").agg(*milestone_counts)
