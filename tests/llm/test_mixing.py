"""Test source targets against a reference allocation and samples against inclusion probabilities."""

import random

import pytest
from pyspark.sql.functions import avg, col

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    table,
    add_conflicting_columns,
    tokenize_words,
)
from trialstar.llm.mixing import (
    length_priority,
    mix_sources,
    explode_copies,
    word_count,
)

SIZED_DOC_SCHEMA = "doc_id long, source string, words long, quality double"


def reference_targets(sizes, weights):
    targets, uncapped = {}, dict(weights)
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(uncapped.values())
        over_cap = [
            source
            for source, weight in uncapped.items()
            if scale * weight > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: scale * weight for source, weight in uncapped.items()
            }
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del uncapped[source]


def run_mix(docs, weights, **options):
    return mix_sources(docs, weights, col("words"), col("quality"), **options)


def test_mix_meets_source_targets_within_half_a_row_and_is_deterministic(either_spark):
    rng = random.Random(0)
    n_rows = {"": 2, "B": 300, "a": 40, "b10": 35, "b2": 60, "é": 1, None: 80}
    rows = [
        (i, source, rng.randrange(50), rng.random())
        for source, n in n_rows.items()
        for i in range(n)
    ]
    rows += [(1, "a", 20, 0.5)] * 250 + [(None, "b2", None, None)]
    sizes = {
        source: sum(row[2] or 0 for row in rows if row[1] == source)
        for source in n_rows
    }
    targets = reference_targets(sizes, dict(zip(n_rows, [5, 2, 1] * 3, strict=False)))

    docs = add_conflicting_columns(
        table(either_spark, SIZED_DOC_SCHEMA, rows), "size target rank row"
    )
    mixed = run_mix(docs, [5, 2, 1]).collect()
    assert len(mixed) == len(rows) and {row.rank for row in mixed} == {"mine"}
    for source, target in targets.items():
        source_rows = [row for row in mixed if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= 25
        assert all(abs(row.copies - target / sizes[source]) < 1 for row in source_rows)
    assert_same_rows(run_mix(docs.repartition(5), [5, 2, 1]), mixed)


def test_sample_has_fixed_size_and_follows_unequal_inclusion_probabilities(spark):
    rows = [(i, "web", 1, float(i % 2)) for i in range(6000)] + [
        (0, "unlisted", 4000, 1.0)
    ]
    mixed = run_mix(
        table(spark, SIZED_DOC_SCHEMA, rows), {"web": 1, "absent": 9}, share=0.84
    )
    mean_copies = mixed.groupBy("source", "inclusion").agg(avg("copies"))
    stats = mean_copies.orderBy("inclusion").collect()
    assert [row[1] for row in stats] == pytest.approx([0, 0.28, 0.52])
    assert [row[2] for row in stats] == pytest.approx([0, 1.28, 1.52], abs=0.02)
    assert_same_rows(explode_copies(mixed).groupBy("source").count(), [("web", 8400)])


def test_word_count_and_length_priority_handle_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, "word " * 500_000]
    result = table(spark, "text string", zip(texts)).select(
        word_count("text"), length_priority("text")
    )
    sizes, priorities = zip(*result.collect(), strict=True)
    assert [*sizes] == [len(tokenize_words(text)) for text in texts]
    assert priorities[0] == 0 < priorities[3] < priorities[-1] < 1


@pytest.mark.parametrize("rows", [[], [(1, "web", 0, 0.5)]])
def test_samples_nothing_when_total_size_is_zero(spark, rows):
    assert_same_rows(
        run_mix(table(spark, SIZED_DOC_SCHEMA, rows), [1]).select("target", "copies"),
        [(0.0, 0)] * len(rows),
    )
