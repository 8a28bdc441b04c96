"""Bootstrap confidence intervals for mean enrollment, which is too skewed for a normal approximation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    percentile,
    sequence,
    sort_array,
    try_divide,
    xxhash64,
)

from trialstar.functions.numeric import hashed_normal, poisson_from_normal
from trialstar.functions.outcomes import has_status
from trialstar.functions.trials import has_sponsor
from trialstar.operators.reshape import compute_once
from trialstar.session import get_shuffle_partitions


def enrollment_intervals(
    trials: DataFrame, n_resamples: int = 1_000, min_rows: int = 30, seed: int = 0
) -> DataFrame:
    """Compute mean enrollment per sponsor class, with its standard error and 95% percentile interval.

    Uses the Poisson bootstrap: each record gets a Poisson(1) weight per resample, so ``n`` records
    with the same enrollment have a combined Poisson(n) weight. The cost is therefore the number of
    distinct enrollment values times ``n_resamples``, regardless of the record count. Random draws
    are hashed from the class, enrollment, resample index and seed, so results are deterministic.
    """
    group_col = "lead_sponsor_class"
    enrollment = col("enrollment_count")
    n = col("count")
    # Repartition the small histogram so that the explode below does not run in a single task.
    histogram = (
        trials.where(has_status() & has_sponsor() & enrollment.isNotNull())
        .groupBy(group_col, enrollment)
        .count()
        .repartition(
            get_shuffle_partitions(trials.sparkSession), xxhash64(group_col, enrollment)
        )
    )
    bins = histogram.withColumn("resample", explode(sequence(lit(1), lit(n_resamples))))
    draws = compute_once(
        bins, z=hashed_normal(xxhash64(group_col, enrollment, "resample", lit(seed)))
    )
    weight = col("taken")
    enrollment_double = enrollment.cast("double")
    resample_means = (
        draws.withColumn("taken", poisson_from_normal(n, col("z")))
        .groupBy(group_col, "resample")
        .agg(
            F.sum(n).alias("n_rows"),
            (F.sum(n * enrollment_double) / F.sum(n)).alias("avg_enrollment"),
            try_divide(F.sum(weight * enrollment_double), F.sum(weight)).alias("mean"),
        )
    )
    # Sort the means so that the floating-point summation order, and thus the result, is deterministic.
    class_stats = (
        resample_means.where(col("n_rows") >= min_rows)
        .groupBy(group_col, "n_rows")
        .agg(
            F.max("avg_enrollment").alias("avg_enrollment"),
            sort_array(collect_list("mean")).alias("means"),
            percentile("mean", [0.025, 0.975]).alias("bounds"),
        )
    )
    bootstrap_mean = expr("aggregate(means, 0D, (s, m) -> s + m) / size(means)")
    return compute_once(class_stats, centre=bootstrap_mean).selectExpr(
        group_col,
        "n_rows",
        "avg_enrollment",
        "sqrt(aggregate(means, 0D, (s, m) -> s + pow(m - centre, 2)) / size(means)) AS std_error",
        "bounds[0] AS ci_low",
        "bounds[1] AS ci_high",
    )
