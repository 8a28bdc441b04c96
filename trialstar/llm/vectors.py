"""Shared vector search utilities that run blocks of queries against bounded-size shards."""

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from trialstar.operators.checkpoints import measure
from trialstar.operators.lookup import lookup

QUERY_BLOCK_ROWS = 16_384

# Takes (shard rows, query ids, query vectors) and yields the top ids and scores for each query.
ShardSearch = Callable[
    [pa.Table, np.ndarray, np.ndarray], Iterable[tuple[np.ndarray, np.ndarray]]
]


def valid_vectors(df: DataFrame) -> DataFrame:
    """Return valid, distinct ``(vec_id, embedding)`` pairs without widening float embeddings.

    Drops rows with a null id and vectors that are null, empty or contain a null or non-finite
    component. Different vectors with the same id are separate candidates, but share one ranking
    when used as queries. Deduplication only compares vectors whose id occurs more than once.
    """
    source_type = df.select("embedding").dtypes[0][1]
    target_type = source_type if source_type == "array<float>" else "array<double>"
    typed = df.select(col("vec_id").cast("long"), col("embedding").cast(target_type))
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid = typed.where(isnotnull("vec_id") & (size("embedding") > 0) & is_finite)
    duplicate_ids = measure(
        typed.groupBy("vec_id").count().where("count > 1").select("vec_id")
    )
    if not duplicate_ids.n_rows:
        return valid
    unique = lookup(valid, duplicate_ids, "vec_id", "left_anti")
    return unique.union(lookup(valid, duplicate_ids, "vec_id", "left_semi").distinct())


def with_shards(vectors: DataFrame, n_shards: int) -> DataFrame:
    """Add ``width`` and ``shard``, hashing both id and vector to avoid skew on either one."""
    return vectors.withColumns(
        {"width": size("embedding"), "shard": _hash_bucket(n_shards)}
    )


def n_parts(n_rows: int, rows_per_part: int) -> int:
    return max(1, math.ceil(n_rows / rows_per_part))


def as_matrix(vectors: pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    """Convert equal-length Arrow lists to a NumPy matrix with one row per list."""
    return (
        vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(vectors), -1)
        .astype(dtype)
    )


def search_shards(
    shards: DataFrame,
    n_shards: int,
    queries: DataFrame,
    search: ShardSearch,
    score_type: str,
    block_rows: int,
) -> DataFrame:
    """Run ``search`` on every pair of shard and query block with the same vector dimension.

    Neither side is broadcast, so there can be any number of queries. A task holds one shard and one
    block at a time. The result has ``query_id``, ``vec_id`` and ``score``.
    """

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        ids = [np.empty(0, np.int64)]
        scores = [np.empty(0, score_type)]
        query_ids = block["vec_id"].to_numpy() if len(shard) else ids[0]
        if len(query_ids):
            ids, scores = zip(
                *search(shard, query_ids, as_matrix(block["embedding"])), strict=True
            )
            query_ids = np.repeat(query_ids, list(map(len, ids)))
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": np.hstack(ids),
                "score": np.hstack(scores),
            }
        )

    measured = measure(queries)
    n_blocks = n_parts(measured.n_rows, block_rows)
    blocks = measured.frame.withColumns(
        {"width": size("embedding"), "block": _hash_bucket(n_blocks)}
    )
    tile_keys = ("width", "shard", "block")
    left = shards.withColumn("block", _explode_range(n_blocks)).groupBy(*tile_keys)
    right = blocks.withColumn("shard", _explode_range(n_shards)).groupBy(*tile_keys)
    return left.cogroup(right).applyInArrow(
        search_tile, f"query_id long, vec_id long, score {score_type}"
    )


def top_k_per_query(hits: DataFrame, k: int, order_by: Column) -> DataFrame:
    """Merge per-shard results into a global top k. Each task shuffles at most k rows per query."""
    rank = row_number().over(Window.partitionBy("query_id").orderBy(order_by, "vec_id"))
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id", "embedding"), lit(n_buckets)).cast("int")


def _explode_range(n: int) -> Column:
    return explode(sequence(lit(0), lit(n - 1)))
