"""Skew-aware joins against lookup tables of any size that have few rows per key."""

import json
import math
import zlib
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    crc32,
    explode,
    explode_outer,
    expr,
    floor,
    from_json,
    get,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    transform,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from trialstar.operators.checkpoints import Measured, checkpoint, measure
from trialstar.session import get_shuffle_partitions

# Session config key for the maximum size of a broadcast table, in measured bytes.
BROADCAST_LIMIT_KEY = "spark.trialstar.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Hot key threshold and salt bucket size, as fractions of the average row count per task.
_HOT_KEY_THRESHOLD = 1 / 2
_SALT_BUCKET_FRACTION = 1 / 16

_KEY_HASH_BYTES = 16
_MAX_LITERAL_BYTES = 2**20
_MAX_SKETCH_SIZE = 1_000_000
_HASH = "_key_hash"
_SALT = "_salt"


def lookup(
    df: DataFrame,
    table: DataFrame | Measured,
    on: str | Sequence[str],
    how: str = "left",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to the lookup ``table`` on the shared join keys ``on``.

    The table is measured first, unless the caller has already done so to reuse it. If it is within
    the broadcast limit, ``df`` is not shuffled. Otherwise both sides are shuffled, and hot keys in
    ``df``, including null, are salted across multiple tasks.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``. Prefer ``left`` to ``inner``
            when nearly all rows match, as it skips the pre-filter for unmatched rows.
        skewed_like: A DataFrame with the same hot keys, used to detect them when ``df`` is
            expensive to compute.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    keys = [on] if isinstance(on, str) else list(on)
    if not isinstance(table, Measured):
        table = measure(table)
    limit = broadcast_limit(df.sparkSession)
    if table.n_bytes <= limit:
        return df.join(broadcast(table.frame), keys, how)

    # If the key hashes fit in a broadcast, use them to drop unmatched rows before the shuffle.
    if how in ("inner", "left_semi") and table.n_rows * _KEY_HASH_BYTES <= limit:
        hashes = broadcast(table.frame.select(_key_hash(keys).alias(_HASH)))
        df = df.join(hashes, _key_hash(keys) == col(_HASH), "left_semi")
    n_tasks = get_shuffle_partitions(df.sparkSession)
    salt_counts = hot_key_salt_counts(
        df if skewed_like is None else skewed_like, keys, n_tasks
    )
    if not salt_counts:
        return df.join(table.frame, keys, how)
    return _salted_join(df, table.frame, keys, how, salt_counts, n_tasks)


def lookup_wide(
    df: DataFrame, table: DataFrame | Measured, on: Sequence[str]
) -> DataFrame:
    """Run a left :func:`lookup` for wide rows that cost more to shuffle than to scan twice.

    If the table is too large to broadcast, its entries for the most frequent keys in ``df`` are
    still broadcast, and only the remaining rows are shuffled. The table must have one row per key.
    """
    keys = list(on)
    limit = broadcast_limit(df.sparkSession)
    if not isinstance(table, Measured):
        table = measure(table)
    if table.n_bytes <= max(limit, 0):
        return lookup(df, table, keys)
    key_bands = checkpoint(
        df.groupBy(*keys).agg(floor(log2(F.count("*"))).alias("_band"))
    )
    bands = sorted(key_bands.groupBy("_band").count().collect(), reverse=True)
    max_keys = limit * table.n_rows // table.n_bytes
    cum_counts = accumulate(n_keys for _, n_keys in bands)
    broadcast_bands = [
        band for (band, _), n_keys in zip(bands, cum_counts) if n_keys <= max_keys
    ]
    if not broadcast_bands:
        return lookup(df, table, keys)
    frequent = measure(
        table.frame.join(
            key_bands.where(col("_band") >= broadcast_bands[-1]), keys, "left_semi"
        )
    )
    remaining = lookup(df, frequent, keys, "left_anti")
    return lookup(df, frequent, keys, "inner").unionByName(
        lookup(remaining, table, keys)
    )


def map_array_elements(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Apply ``mapping`` to the strings in the array ``column`` and deduplicate the results.

    A small mapping is inlined into the plan as a literal of hash-bucketed maps to avoid a shuffle.
    With a larger one, the elements are exploded, joined and re-aggregated.

    Args:
        mapping: Two non-null columns: a unique source string and its replacement.
    """
    table = measure(mapping.toDF(column, "_new"))
    if table.n_bytes > min(broadcast_limit(df.sparkSession), _MAX_LITERAL_BYTES):
        # Checkpoint to keep the row ids stable, as a retried task could assign different ones.
        numbered = checkpoint(df.withColumn("_row", monotonically_increasing_id()))
        return (
            lookup(numbered.withColumn(column, explode_outer(column)), table, column)
            .groupBy(*numbered.drop(column).columns)
            .agg(collect_set(coalesce("_new", column)).alias(column))
            .select(*df.columns)
        )
    buckets: list[dict[str, str]] = [{} for _ in range(table.n_rows // 4 + 1)]
    for old, new in table.frame.collect():
        buckets[zlib.crc32(old.encode()) % len(buckets)][old] = new
    maps = from_json(lit(json.dumps(buckets)), "array<map<string, string>>")

    def map_element(old: Column) -> Column:
        bucket = get(maps, (crc32(old.cast("binary")) % len(buckets)).cast("int"))
        return coalesce(try_element_at(bucket, old), old)

    return df.withColumn(column, array_distinct(transform(column, map_element)))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast size limit, in measured bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_BYTES)))


def _salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    salt_counts: dict[int, int],
    n_tasks: int,
) -> DataFrame:
    """Join with hot keys salted, replicating their ``table`` rows for every salt value."""
    left = df.withColumn(_SALT, row_salt(salt_counts, keys))
    right = table.withColumn(_SALT, explode_salts(salt_counts, keys))

    # Assigning salt buckets to consecutive partitions balances better than hashing them. Skip semi
    # and anti joins: the optimizer would push them below the repartition and shuffle twice.
    if how in ("left", "inner"):
        task = ((pmod(_key_hash(keys), n_tasks) + col(_SALT)) % n_tasks).cast("int")
        left, right = (
            side.withColumn(_SALT, task).repartitionById(n_tasks, _SALT)
            for side in (left, right)
        )
    return left.join(right, [*keys, _SALT], how).drop(_SALT)


def hot_key_salt_counts(df: DataFrame, keys: list[str], n_tasks: int) -> dict[int, int]:
    """Map each hot key's hash to its number of salt buckets, using a single-pass top-k sketch."""
    max_keys = math.ceil(n_tasks / _HOT_KEY_THRESHOLD)
    sketch = (
        f"approx_top_k({_HASH}, {max_keys}, {min(16 * max_keys, _MAX_SKETCH_SIZE)})"
    )
    hashes = df.select(_key_hash(keys).alias(_HASH))
    top_keys, n_rows = hashes.selectExpr(sketch, "count(*)").first()
    return {
        key_hash: min(math.ceil(load / _SALT_BUCKET_FRACTION), n_tasks)
        for key_hash, count in top_keys
        if (load := count * n_tasks / n_rows) >= _HOT_KEY_THRESHOLD
    }


def is_hot_key(salt_counts: dict[int, int], keys: list[str]) -> Column:
    """Return whether a row's key has more than one salt bucket."""
    return _n_salts(salt_counts, keys) > 1


def row_salt(salt_counts: dict[int, int], keys: list[str]) -> Column:
    """Assign each row to one of its key's salt buckets."""
    # Salting by input partition id spreads even exact duplicates and is stable across task retries.
    # Making it non-nullable lets a semi and an anti join on the same rows reuse one shuffle.
    return zeroifnull(spark_partition_id() % _n_salts(salt_counts, keys))


def explode_salts(salt_counts: dict[int, int], keys: list[str]) -> Column:
    """Replicate a row once for each salt value of its key."""
    return explode(sequence(lit(0), _n_salts(salt_counts, keys) - 1))


def _n_salts(salt_counts: dict[int, int], keys: list[str]) -> Column:
    counts = expr(
        f"map({', '.join(f'{key_hash}L, {n}' for key_hash, n in salt_counts.items())})"
    )
    return coalesce(
        try_element_at(counts.cast("map<bigint, int>"), _key_hash(keys)), lit(1)
    )


def _key_hash(keys: list[str]) -> Column:
    # Cast to string so that both join sides hash the same even if one has a wider numeric type.
    return xxhash64(*(col(key).cast("string") for key in keys))
