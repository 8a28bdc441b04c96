"""Portfolio metrics for each sponsor."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, try_divide, when, zeroifnull

from trialstar.functions.aggregates import sums
from trialstar.functions.outcomes import COUNT_COLUMNS, count_outcomes, has_status
from trialstar.functions.trials import SPONSOR_KEY, has_sponsor, sponsor_name
from trialstar.operators.checkpoints import checkpoint
from trialstar.operators.lookup import lookup
from trialstar.operators.ordering import SortedGroups, group_sum, running_sum


def scorecard(trials: DataFrame) -> DataFrame:
    """Return each sponsor's outcomes, exact median enrollment and volume rank within its class."""
    sponsors = checkpoint(_sponsor_stats(trials))
    return lookup(
        sponsors, _class_ranks(sponsors), ["lead_sponsor_class", "total"]
    ).select(
        *SPONSOR_KEY,
        *COUNT_COLUMNS,
        _concluded_rate(col("completed"), col("abandoned")).alias("concluded_rate"),
        "class_rate",
        "median_enrollment",
        "volume_rank",
    )


def _sponsor_stats(trials: DataFrame) -> DataFrame:
    """Compute counts and median enrollment per sponsor, using a histogram to avoid sorting records."""
    enrollment = col("enrollment_count")
    histogram = (
        trials.where(has_status() & has_sponsor())
        .groupBy("lead_sponsor_class", sponsor_name(), enrollment)
        .agg(*count_outcomes(), count(enrollment).alias("sized"))
    )
    bin_count = col("sized")
    running_count = col("through")
    total_count = col("n_sized")
    cumulative = SortedGroups.of(histogram, SPONSOR_KEY, [enrollment]).with_columns(
        through=running_sum(bin_count), n_sized=group_sum(bin_count)
    )
    # Matches the bin containing the midpoint, or both adjacent bins if it falls on their boundary.
    is_median_bin = (2 * (running_count - bin_count) <= total_count) & (
        total_count <= 2 * running_count
    )
    median = avg(when(is_median_bin, enrollment)).alias("median_enrollment")
    return cumulative.rows().groupBy(*SPONSOR_KEY).agg(*sums(*COUNT_COLUMNS), median)


def _class_ranks(sponsors: DataFrame) -> DataFrame:
    """Rank each trial total within its sponsor class and add the class completion rate.

    The windows run over distinct totals, so ``n`` records produce at most ``sqrt(2 * n)`` rows.
    """
    totals = sponsors.groupBy("lead_sponsor_class", "total").agg(
        count("*").alias("n_sponsors"), *sums("completed", "abandoned")
    )
    class_window = Window.partitionBy("lead_sponsor_class")
    preceding_window = class_window.orderBy(desc("total")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    completed, abandoned = (
        F.sum(name).over(class_window) for name in ("completed", "abandoned")
    )
    return totals.select(
        "lead_sponsor_class",
        "total",
        _concluded_rate(completed, abandoned).alias("class_rate"),
        (zeroifnull(F.sum("n_sponsors").over(preceding_window)) + 1).alias(
            "volume_rank"
        ),
    )


def _concluded_rate(completed: Column, abandoned: Column) -> Column:
    return try_divide(completed, completed + abandoned)
