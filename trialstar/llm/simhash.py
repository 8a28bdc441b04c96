"""Near-duplicate detection by SimHash (Charikar, 2002) with deletion-variant signatures.

Fingerprints within Hamming distance ``d`` differ by at most one bit in one of ``d // 2 + 1``
segments (Zhang et al., 2013), so they share a signature: that segment with one bit masked out.
Joining on the signature and verifying the full distance finds every near-duplicate pair.

Such pairs also share a stem: the same segment without the third that contains the masked bit. Each
fingerprint is therefore shuffled once per stem and expanded into signatures after the shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from trialstar.llm.batches import (
    offsets_and_bytes,
    map_texts,
    split_words,
    rebatch_by_group,
)
from trialstar.llm.positions import array_literal
from trialstar.operators.checkpoints import Measured, checkpoint, measure
from trialstar.operators.components import connected_components
from trialstar.operators.lookup import lookup
from trialstar.operators.ordering import first_per_key
from trialstar.operators.reshape import union_all
from trialstar.session import get_shuffle_partitions

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BUCKET_ROWS = 2048
HASH_SEED = 42

_BITS = 64
_BUCKET = ("mask", "signature")
_MAX_BUFFERED_LINKS = 500_000

# Fewer stems would shuffle less, but be too short to spread the fingerprints over many tasks.
_STEMS_PER_SEGMENT = 3


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of ``text`` as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased, and repeated shingles count each time. A text shorter than ``shingle_words`` is a
    single shingle. A null text, or one without words, has fingerprint zero.
    """
    return map_texts(partial(_fingerprints, shingle_words=shingle_words), "long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components of near-duplicate fingerprints.

    Returns:
        One row per input row, including duplicates, with ``doc_id``, ``fingerprint`` and
        ``component_id`` (the smallest id in the group). Rows with a null id are matched like any
        other, and a group of only such rows has a null ``component_id``. Other columns of ``docs``
        are not read.
    """
    hashed = checkpoint(
        docs.select("doc_id", fingerprint(shingle_words).alias("fingerprint"))
    )
    grouped = _with_representative(hashed, col("doc_id"), max_distance)
    return grouped.selectExpr(
        "doc_id", "fingerprint", "nvl(leader, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row from each of the :func:`near_duplicate_groups`, with all columns unchanged.

    Keeps the row with the smallest ``doc_id`` (nulls last), breaking ties by row hash. Identical
    rows are deduplicated too, and all texts without words count as one group.
    """
    version = struct(
        isnull("doc_id").alias("lacks_id"),
        zeroifnull("doc_id").alias("id"),
        xxhash64("text").alias("text_hash"),
    ).alias("version")
    hashed = checkpoint(
        docs.select(version, fingerprint(shingle_words).alias("fingerprint"))
    )
    duplicates = measure(
        _with_representative(hashed, col("version"), max_distance)
        .where(isnotnull("leader"))
        .groupBy("version", (col("version") == col("leader")).alias("leads"))
        .count()
        .where(~col("leads") | (col("count") > 1)),
        n_repeated_leaders=count_if("leads"),
    )
    rows = docs.select(version, struct("*").alias("row"))
    deduped = lookup(rows, duplicates, "version", "left_anti", skewed_like=hashed)
    if duplicates.figures["n_repeated_leaders"]:
        tied = lookup(
            rows, duplicates.frame.where("leads"), "version", "left_semi", hashed
        )
        deduped = deduped.union(
            first_per_key(tied, ["version"], [xxhash64(to_json("row"))])
        )
    return deduped.select("row.*")


def fingerprint_links(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return edges ``a``, ``b`` that give the same components as all pairs within ``max_distance``.

    Args:
        fingerprints: Distinct values of ``fingerprint``.
        bucket_rows: Maximum number of fingerprints compared pairwise in one bucket. Larger buckets
            are split by extending their signatures until they fit, without losing any edges.
    """
    if not 0 <= max_distance < _BITS // 2 or bucket_rows < 2**max_distance:
        raise ValueError(
            "max_distance must be from 0 to 31, and 2**max_distance <= bucket_rows"
        )
    n_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    repartitioned = fingerprints.repartition(n_partitions, "fingerprint")
    segments = repartitioned.withColumn(
        "segment", explode(_segment_masks(max_distance))
    )
    entries = _explode_stems(segments, max_distance)
    hot_stems = measure(_candidate_hot_buckets(segments, max_distance, bucket_rows))
    if hot_stems.n_rows:
        # A hot stem would skew one partition, so shuffle its rows by signature instead.
        skewed = lookup(entries, hot_stems, "stem", "left_semi")
        signatures = _split_oversized_buckets(
            _explode_variants(skewed, max_distance), max_distance, bucket_rows
        )
        entries = union_all(
            [lookup(entries, hot_stems, "stem", "left_anti"), signatures]
        )
    # Repartition explicitly, or Spark would size tasks by the stems rather than their variants.
    shuffled = entries.select("mask", "fingerprint").repartition(
        n_partitions, _bucket_hash()
    )
    return (
        _explode_variants(shuffled, max_distance)
        .select(_bucket_hash().alias("bucket"), "fingerprint")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_verified_links, max_distance=max_distance), "a long, b long"
        )
    )


def _with_representative(
    hashed: DataFrame, id_col: Column, max_distance: int
) -> DataFrame:
    """Add ``leader``, the smallest ``id_col`` in each row's group, or null for singletons."""
    groups = checkpoint(
        hashed.groupBy("fingerprint").agg(
            F.min(id_col).alias("first"), count("*").alias("n")
        )
    )
    edges = fingerprint_links(groups.select("fingerprint"), max_distance)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    duplicates = checkpoint(
        lookup(groups, components, "fingerprint")
        .where((col("n") > 1) | isnotnull("component"))
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives = duplicates.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    assignments = lookup(duplicates, representatives, "component").select(
        "fingerprint", "leader"
    )
    return lookup(hashed, assignments, "fingerprint")


def _segments(max_distance: int) -> dict[int, np.ndarray]:
    """Map each segment's mask to its individual bits, as signed 64-bit integers."""
    bits = np.left_shift(np.int64(1), np.arange(_BITS))
    return {
        int(part.sum()): part for part in np.array_split(bits, max_distance // 2 + 1)
    }


def _segment_masks(max_distance: int) -> Column:
    return array_literal(list(_segments(max_distance)), LongType())


def _stem_masks(bits: np.ndarray) -> dict[int, list[int]]:
    """Map each stem mask of the segment made up of ``bits`` to its variant masks."""
    segment = int(bits.sum())
    parts = np.array_split(bits, _STEMS_PER_SEGMENT)
    return {segment ^ int(part.sum()): (segment ^ part).tolist() for part in parts}


def _explode_stems(segments: DataFrame, max_distance: int) -> DataFrame:
    """Explode each ``segment`` into one row per stem, with the stem's hash in ``stem``."""
    masks = (
        when(
            col("segment") == segment,
            array_literal(list(_stem_masks(bits)), LongType()),
        )
        for segment, bits in _segments(max_distance).items()
    )
    return _bucket_entries(segments, coalesce(*masks)).withColumn(
        "stem", _bucket_hash()
    )


def _explode_variants(entries: DataFrame, max_distance: int) -> DataFrame:
    """Explode each stem into one deletion variant per omitted bit. Other rows pass through."""
    masks = (
        when(col("mask") == stem, array_literal(variants, LongType()))
        for bits in _segments(max_distance).values()
        for stem, variants in _stem_masks(bits).items()
    )
    return _bucket_entries(entries, coalesce(*masks, array("mask")))


def _bucket_entries(df: DataFrame, masks: Column) -> DataFrame:
    """Return one row per ``fingerprint`` and ``mask``, with the masked value as ``signature``."""
    exploded = df.select("fingerprint", explode(masks).alias("mask"))
    return exploded.withColumn("signature", _signature())


def _signature() -> Column:
    return col("fingerprint").bitwiseAND(col("mask"))


def _bucket_hash() -> Column:
    return xxhash64("mask", _signature())


def _candidate_hot_buckets(
    segments: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Find stems whose buckets may be oversized, counting segments rather than all variants.

    A bucket covers two segment values, so one of them must account for at least half of its rows.
    """
    value = col("fingerprint").bitwiseAND(col("segment")).alias("fingerprint")
    frequent = (
        segments.groupBy("segment", value).count().where(2 * col("count") > bucket_rows)
    )
    return _explode_stems(frequent, max_distance).select("stem").distinct()


def _split_oversized_buckets(
    entries: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Split buckets by extending their signatures until none exceeds ``bucket_rows`` rows."""
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    within_limit = []
    while True:
        sizes = entries.groupBy(*_BUCKET).agg(count("*").alias("n"), varying_bits)
        oversized = measure(sizes.where(col("n") > bucket_rows).drop("n"))
        if not oversized.n_rows:
            return union_all([entries, *within_limit])
        within_limit.append(lookup(entries, oversized, _BUCKET, "left_anti"))
        entries = _extend_signatures(entries, oversized, max_distance)


def _extend_signatures(
    entries: DataFrame, oversized: Measured, max_distance: int
) -> DataFrame:
    """Extend the signatures in oversized buckets so that near-duplicates still share one.

    The bits that vary within a bucket are assigned round-robin to ``max_distance + 1`` parts, so
    two fingerprints within ``max_distance`` match exactly on at least one part.
    """
    n_parts = max_distance + 1
    bits = f"filter(transform(sequence(0, {_BITS - 1}), i -> 1L << i), bit -> varying & bit != 0)"
    part = f"filter({bits}, (bit, i) -> i % {n_parts} = part)"
    mask = f"aggregate({part}, ~varying, (mask, bit) -> mask | bit)"
    masks = expr(f"transform(sequence(0, {max_distance}), part -> {mask})")
    members = lookup(
        entries, oversized.frame.withColumn("masks", masks), _BUCKET, "inner"
    )
    return checkpoint(_bucket_entries(members, col("masks")).distinct())


def _verified_links(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Self-join sorted buckets and yield a spanning forest of the pairs within ``max_distance``."""
    for batch in rebatch_by_group(batches, "bucket"):
        buckets = batch["bucket"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        distinct, node_ids = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(distinct))
        for pairs in _close_pairs(buckets, fingerprints.view(np.uint64), max_distance):
            roots = _union_pairs(roots, node_ids[pairs])
        has_parent = roots != np.arange(len(distinct))
        yield pa.record_batch(
            {"a": distinct[roots[has_parent]], "b": distinct[has_parent]}
        )


def _close_pairs(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield same-bucket row index pairs within ``max_distance``, in batches of shape (2, n)."""
    bucket_end = np.searchsorted(buckets, buckets, side="right")
    left = np.arange(len(buckets))
    gap = 0
    buffer = []
    n_buffered = 0
    while len(left):
        gap += 1
        left = left[left + gap < bucket_end[left]]
        hits = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + gap])
            <= max_distance
        ]
        buffer.append(np.stack([hits, hits + gap]))
        n_buffered += len(hits)
        if n_buffered > _MAX_BUFFERED_LINKS or not len(left):
            yield np.hstack(buffer)
            buffer, n_buffered = [], 0


def _union_pairs(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge ``pairs`` into the union-find forest and return each node's root."""
    while (pairs := pairs[:, roots[pairs[0]] != roots[pairs[1]]]).size:
        np.minimum.at(roots, roots[pairs].max(axis=0), roots[pairs].min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    rows, hashes = _shingle_hashes(texts, shingle_words)
    byte_to_bits = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(float)
    bit_counts = [
        np.bincount(256 * rows + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    is_set = (
        2 * np.hstack(bit_counts) > np.bincount(rows, minlength=len(texts))[:, None]
    )
    return pa.array(np.packbits(is_set, bitorder="little").view("<i8"))


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every shingle."""
    rows, words = split_words(pc.ascii_lower(texts))
    offsets, word_bytes = offsets_and_bytes(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    text_end = np.cumsum(np.bincount(rows))[rows]
    is_first_word = np.diff(rows, prepend=-1) != 0
    starts = np.flatnonzero(
        is_first_word | (np.arange(len(rows)) + shingle_words <= text_end)
    )
    ends = np.minimum(starts + shingle_words, text_end[starts])
    bounds = zip(
        memoryview(offsets[starts]), memoryview(offsets[ends] - 1), strict=True
    )
    hashes = (
        xxh64_intdigest(word_bytes[start:end], HASH_SEED) for start, end in bounds
    )
    return rows[starts], np.fromiter(hashes, "<u8", len(starts))
