"""Hilbert curve sharding, which enables file skipping for filters on any of several columns."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count, expr, floor, lit, struct

from trialstar.llm.positions import count_at_most, assign_positions, unpack_row
from trialstar.operators.ordering import SortedGroups, group_sum, running_sum
from trialstar.session import run_concurrently

BITS_PER_DIMENSION = 8


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    bits: int = BITS_PER_DIMENSION,
) -> DataFrame:
    """Sort ``rows`` by Hilbert index over ``dimensions`` and split them into ``n_shards`` ranges.

    Each dimension (numeric, string or date) is quantized to ``2**bits`` buckets by its exact rank
    among all rows, so skewed values fill the grid evenly. Nulls go to the lowest bucket. Shard
    sizes differ by at most one row, even if all rows share a cell or are duplicates. Ties are
    broken deterministically by row hash. With fewer rows than shards, some shards are empty.

    Returns:
        Every row with ``curve_index``, ``shard`` and ``slot``, its 0-based position in the shard.
        These replace any existing columns of the same name.
    """
    if n_shards < 1 or not 0 < bits <= 16 or not 0 < bits * len(dimensions) <= 62:
        raise ValueError(
            "need a shard, 1 to 16 bits per dimension, and 1 to 62 bits in all"
        )

    def compute_curve_index(cells: pa.Array) -> pa.Array:
        coordinates = cells.flatten().to_numpy().reshape(-1, len(dimensions))
        return pa.array(hilbert_index(coordinates, bits))

    quantizers = (
        partial(_quantile_bucket, rows, dimension, 2**bits) for dimension in dimensions
    )
    cell = array(*run_concurrently(rows.sparkSession, *quantizers))
    indexed = rows.withColumn(
        "curve_index", arrow_udf(compute_curve_index, "long")(cell)
    )
    ranked, n_rows = assign_positions(indexed, col("curve_index"))
    shard = f"position * {n_shards} div {max(n_rows, 1)}"
    slot = f"position - (({shard}) * {n_rows} + {n_shards - 1}) div {n_shards}"
    return unpack_row(ranked, shard=expr(f"int({shard})"), slot=expr(slot))


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the output of :func:`assign_shards` to a new Parquet directory, partitioned by shard.

    Each file covers a contiguous range of the curve, so its min/max statistics are tight in every
    dimension. No extra shuffle is needed, and a large shard is written by many tasks in parallel.
    """
    writer = sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard")
    writer.option("maxRecordsPerFile", rows_per_file).parquet(path)


def shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's ``n_rows`` and per-dimension ``min`` and ``max``, for shard pruning."""
    bounds = (
        struct(F.min(d).alias("min"), F.max(d).alias("max")).alias(d)
        for d in dimensions
    )
    return sharded.groupBy("shard").agg(count("*").alias("n_rows"), *bounds)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of coordinates below ``2**bits`` (Skilling, 2004)."""
    axes = cells.T.astype(np.int64, order="C")
    index = np.zeros(len(cells), np.int64)
    parity = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        lower_bits = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit) & 1
            parity ^= is_set
            index = index << 1 | parity
            # Within the selected half, either reflect the curve or swap two axes.
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & lower_bits)
            axes[0] ^= np.where(is_set, lower_bits, swap_mask)
            axis ^= swap_mask
    return index


def _quantile_bucket(rows: DataFrame, dimension: str, n_levels: int) -> Column:
    """Assign each value of ``dimension`` to one of ``n_levels`` quantile buckets by its midrank."""
    value = col(dimension)
    non_null = rows.where(value.isNotNull())
    counts = non_null.groupBy(lit(0).alias("all"), value.alias("value")).count()
    ranked = SortedGroups.of(counts, ["all"], ["value"]).with_columns(
        through=running_sum(col("count")), total=group_sum(col("count"))
    )
    bucket = floor((col("through") - col("count") / 2) / col("total") * n_levels)
    boundaries: list = []
    for bucket_id, min_value in sorted(
        ranked.rows().groupBy(bucket).agg(F.min("value")).collect()
    ):
        boundaries += [min_value] * (bucket_id - len(boundaries))
    return count_at_most(boundaries, rows.schema[dimension].dataType, value)
