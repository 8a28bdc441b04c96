"""Approximate aggregations that use fixed-size sketches to avoid shuffling every value."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode_outer,
    when,
    xxhash64,
    zeroifnull,
)

from trialstar.functions.lists import CONDITIONS, COUNTRIES
from trialstar.functions.outcomes import has_status, is_completed
from trialstar.functions.trials import has_sponsor
from trialstar.operators.reshape import compute_once
from trialstar.plans.conditions.mapping import condition_entries
from trialstar.plans.star.fact import duration_days

PERCENTILES = (25, 50, 75, 90, 99)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14


def distinct_by_country(trials: DataFrame) -> DataFrame:
    """Count records and estimate distinct trials, sponsors and raw condition names per country."""
    by_country = compute_once(trials, spellings=CONDITIONS.values()).withColumn(
        "country_name", explode(COUNTRIES.values())
    )
    entries = by_country.select(
        "*", posexplode_outer("spellings").alias("place", "spelling")
    )
    is_first_row = zeroifnull("place") == 0
    trial, sponsor = (
        when(is_first_row, col(name)) for name in ("nct_id", "lead_sponsor_name")
    )
    return entries.groupBy("country_name").agg(
        count_if(is_first_row).alias("n_rows"),
        _estimate_distinct(trial).alias("approx_trials"),
        _estimate_distinct(sponsor).alias("approx_sponsors"),
        _estimate_distinct(col("spelling")).alias("approx_conditions"),
    )


def size_and_duration_quantiles(staged: DataFrame) -> DataFrame:
    """Estimate quantiles of enrollment and completed-trial duration per sponsor class."""
    metrics = (
        staged.where(has_status() & has_sponsor())
        .select(
            "lead_sponsor_class",
            col("enrollment_count").alias("enrollment"),
            when(is_completed(), duration_days()).alias("duration_days"),
        )
        .unpivot("lead_sponsor_class", None, "metric", "value")
    )
    probabilities = [pct / 100 for pct in PERCENTILES]
    quantiles = metrics.groupBy("lead_sponsor_class", "metric").agg(
        count("value").alias("n_values"),
        percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias("estimates"),
    )
    by_percentile = map_from_arrays(lit(list(PERCENTILES)), "estimates")
    return quantiles.select(
        "*", explode(by_percentile).alias("pct", "estimate")
    ).select("lead_sponsor_class", "metric", "pct", "n_values", "estimate")


def frequent_conditions(
    trials: DataFrame, condition_map: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return the normalized conditions that make up at least ``min_share`` of all entries.

    A Misra-Gries sketch yields a few hundred candidates with no false negatives. A second pass
    counts them and groups all other names into one bucket, so the long tail is never shuffled.
    """
    name = col("condition_name")
    entries = condition_entries(trials, condition_map).select(
        name, xxhash64(name).alias("key")
    )
    (candidates,) = entries.freqItems(
        ["key"], 1 / (math.ceil(1 / min_share) + 1)
    ).first()
    is_candidate = expr(f"key IN ({', '.join(map(str, candidates)) or 'NULL'})")
    counts = entries.groupBy(when(is_candidate, name).alias("condition_name")).agg(
        count("*").alias("approx_count")
    )
    # The unpartitioned window holds only the candidates and one row for all other names.
    with_total = counts.withColumn(
        "total_entries", F.sum("approx_count").over(Window.partitionBy())
    )
    return with_total.where(
        name.isNotNull() & (col("approx_count") / col("total_entries") >= min_share)
    )


def _estimate_distinct(column: Column) -> Column:
    # Hash the values first because the sketch ignores empty strings.
    hashed = when(column.isNotNull(), xxhash64(column))
    return hll_sketch_estimate(hll_sketch_agg(hashed, HLL_PRECISION))
