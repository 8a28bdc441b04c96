"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests import brute_force
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_text,
    table,
    add_conflicting_columns,
    tokenize_words,
)
from trialstar.llm.simhash import (
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
)


def signed(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_fingerprint(text):
    words = tokenize_words(text)
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in starts], np.uint64
    )
    return signed(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def reference_groups(fingerprints, max_distance=4):
    pairs = itertools.combinations_with_replacement(set(fingerprints), 2)
    return brute_force.components(
        pair for pair in pairs if hamming_distance(*pair) <= max_distance
    )


def test_fingerprints_and_groups_match_brute_force(spark):
    originals = [generate_text(seed, 400) for seed in range(12)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "a b c d a b c d",
        generate_text(99, 400_000),
        *originals,
    ]
    texts += [f"{text} {generate_text(n, n)}" for text in originals for n in (1, 4, 12)]
    rows = [(len(texts) - i, text) for i, text in enumerate(texts)]
    rows += [
        rows[10],
        (None, originals[0].upper().replace("É", "é")),
        (None, "all by itself"),
    ]
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_groups(value for _, value in fingerprints)
    assert sum(len(group) > 1 for group in groups) > 8
    expected = [
        (
            doc_id,
            value,
            min((i for i, other in fingerprints if other in group and i), default=None),
        )
        for group in groups
        for doc_id, value in fingerprints
        if value in group
    ]
    docs_df = add_conflicting_columns(
        table(spark, TEXT_SCHEMA, rows), "fingerprint component_id"
    )
    assert_same_rows(near_duplicate_groups(docs_df), expected)


@pytest.mark.parametrize(
    ("max_distance", "bucket_rows"), [(4, 2048), (4, 40), (3, 30), (7, 2048)]
)
def test_links_preserve_components_with_chains_and_skewed_buckets(
    spark_at_scale, max_distance, bucket_rows
):
    rng = random.Random(max_distance)

    def flip_random_bits(value, n_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    chain = itertools.accumulate(
        rng.choices([max_distance, max_distance + 1], k=300), flip_random_bits
    )
    cluster = (
        flip_random_bits(2**63 + 5, rng.randrange(9), range(0, 64, 2))
        for _ in range(500)
    )
    fingerprints = set(map(signed, [*chain, *cluster]))
    df = table(spark_at_scale, "fingerprint long", zip(fingerprints))
    actual = brute_force.components(
        fingerprint_links(df, max_distance, bucket_rows).collect()
    )
    expected = [
        group
        for group in reference_groups(fingerprints, max_distance)
        if len(group) > 1
    ]
    assert sorted(map(sorted, actual)) == sorted(map(sorted, expected))


def test_fingerprints_are_shuffled_once_per_stem_not_per_signature(spark, monkeypatch):
    fingerprints_df = spark.range(500).selectExpr("xxhash64(id) AS fingerprint")
    shuffle_row_counts = []

    def repartition_spy(df, *args, repartition=type(fingerprints_df).repartition):
        shuffle_row_counts.append(df.count())
        return repartition(df, *args)

    monkeypatch.setattr(type(fingerprints_df), "repartition", repartition_spy)
    assert fingerprint_links(fingerprints_df).collect() == []
    assert max(shuffle_row_counts) == 9 * 500


@pytest.mark.parametrize("bucket_rows", [2048, 32])
def test_links_pairs_sharing_one_signature_for_every_wildcard(spark, bucket_rows):
    rng = random.Random(1)
    segments = [range(22), range(22, 43), range(43, 64)]
    fingerprints = {0, -1}
    for wildcard in range(64):
        other_segments = [bits for bits in segments if wildcard not in bits]
        flipped_bits = [
            wildcard,
            *(bit for bits in other_segments for bit in rng.sample(bits, 2)),
        ]
        value = rng.getrandbits(64)
        fingerprints |= {
            signed(value),
            signed(value ^ sum(1 << bit for bit in flipped_bits)),
        }
        # With small buckets, these non-matches make the segment a hot key for one side of the pair.
        other_segments_mask = sum(1 << bit for bits in other_segments for bit in bits)
        fingerprints |= {
            signed(value ^ rng.getrandbits(64) & other_segments_mask) for _ in range(18)
        }
    links_df = fingerprint_links(
        table(spark, "fingerprint long", zip(fingerprints)), 5, bucket_rows
    )
    expected = sorted(
        sorted(group) for group in reference_groups(fingerprints, 5) if len(group) > 1
    )
    assert len(expected) == 64
    assert sorted(map(sorted, brute_force.components(links_df.collect()))) == expected


def test_deduplication_keeps_one_row_per_group_with_repeated_rows_and_null_ids(
    either_spark,
):
    first, second, third = (generate_text(seed, 2000) for seed in range(3))
    expected = [
        (2, f"{first} more"),
        (7, second),
        (7, "same id"),
        (None, third),
        (8, None),
    ]
    duplicates = [
        (5, first),
        (None, first),
        (None, third),
        (9, " "),
        *[(7, second)] * 20,
    ]
    docs_df = add_conflicting_columns(
        table(either_spark, TEXT_SCHEMA, duplicates + expected),
        "version row leader count",
    )
    assert_same_rows(
        drop_near_duplicates(docs_df), [(*row, *["mine"] * 5) for row in expected]
    )


def test_empty_input_returns_no_groups(spark):
    empty_df = table(spark, TEXT_SCHEMA, [])
    assert (
        near_duplicate_groups(empty_df).collect()
        == drop_near_duplicates(empty_df).collect()
        == []
    )
