"""Association of sponsor class and enrollment with trial completion."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, try_divide, when

from trialstar.functions.outcomes import count_outcomes, has_status
from trialstar.operators.ordering import SortedGroups, group_sum, running_sum
from trialstar.operators.reshape import union_all
from trialstar.vocabulary import INDUSTRY, SPONSOR_CLASS_LABELS

# Standard normal critical value for a two-sided 95% confidence interval.
Z_95 = 1.96


def industry_gap(trials: DataFrame) -> DataFrame:
    """Compute industry's completion rate minus that of each other class, with a 95% Wald interval."""
    sponsor_class = col("lead_sponsor_class")
    class_counts = (
        trials.where(has_status() & sponsor_class.isin(*SPONSOR_CLASS_LABELS))
        .groupBy(sponsor_class)
        .agg(*count_outcomes())
    )
    total = col("total")
    rate = col("completed") / col("total")

    def get_industry_value(value: Column) -> Column:
        # An unpartitioned window is safe here: there are at most seven rows, one per class.
        return F.max(when(sponsor_class == INDUSTRY, value)).over(Window.partitionBy())

    paired_rates = class_counts.select(
        sponsor_class,
        total.alias("class_total"),
        rate.alias("class_rate"),
        get_industry_value(total).alias("industry_total"),
        get_industry_value(rate).alias("industry_rate"),
    ).where((sponsor_class != INDUSTRY) & col("industry_total").isNotNull())

    gap = col("industry_rate") - col("class_rate")
    margin = Z_95 * sqrt(_rate_variance("class") + _rate_variance("industry"))
    return paired_rates.withColumns(
        {"gap": gap, "gap_low": gap - margin, "gap_high": gap + margin}
    )


def size_correlation(trials: DataFrame) -> DataFrame:
    """Compute the correlation of enrollment with completion, for all trials and for concluded trials.

    The Pearson and Spearman coefficients are both derived from an enrollment histogram, which avoids
    sorting the records. Tied records get their average rank.
    """
    enrollment = col("enrollment_count")
    n = col("n")
    histogram = (
        trials.where(has_status() & enrollment.isNotNull())
        .groupBy(enrollment)
        .agg(*count_outcomes())
        .selectExpr(
            "enrollment_count",
            "completed",
            "stack(2, 'all', total, 'concluded', completed + abandoned) AS (population, n)",
        )
        .where(n > 0)
    )
    cumulative = SortedGroups.of(histogram, ["population"], [enrollment]).with_columns(
        through=running_sum(n),
        n_all=group_sum(n),
        size_sum=group_sum(n * enrollment.cast("double")),
    )
    enrollment_deviation = enrollment - col("size_sum") / col("n_all")
    rank_deviation = col("through") - (n + col("n_all")) / 2
    # Zero-count placeholder rows ensure that empty populations still appear in the result.
    placeholders = trials.sparkSession.sql(
        "VALUES ('all', 0), ('concluded', 0) t(population, n)"
    )
    return (
        union_all([cumulative.rows(), placeholders])
        .groupBy("population")
        .agg(
            F.sum(n).alias("n_rows"),
            _correlation_with_completion(enrollment_deviation).alias("pearson"),
            _correlation_with_completion(rank_deviation).alias("spearman"),
        )
    )


def _rate_variance(prefix: str) -> Column:
    rate = col(f"{prefix}_rate")
    return rate * (1 - rate) / col(f"{prefix}_total")


def _correlation_with_completion(deviation: Column) -> Column:
    """Build a correlation aggregate over histogram rows, given each row's ``deviation`` from the mean."""
    n, completed = F.sum("n"), F.sum("completed")
    denominator = sqrt(
        F.sum(col("n") * deviation * deviation) * completed * (1 - completed / n)
    )
    has_variance = count("enrollment_count") > 1
    return when(
        has_variance, try_divide(F.sum(col("completed") * deviation), denominator)
    )
