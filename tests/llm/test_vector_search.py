"""Tests for graph-based and exact vector search against a brute-force reference."""

import math

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import VECTOR_SCHEMA, table, add_conflicting_columns
from trialstar.llm.exact_search import prune_candidates, top_inner_products
from trialstar.llm.graph_search import build_index, measure_recall, nearest_neighbours
from trialstar.llm.pruned_graph import (
    NO_NODE,
    GraphParams,
    beam_search,
    build_graph,
    robust_prune,
)
from trialstar.llm.vectors import valid_vectors

INVALID_VECTORS = [
    (900, None),
    (901, []),
    (902, [1.0, None]),
    (903, [math.nan, 1.0]),
    (904, [-math.inf, 1.0]),
]
INVALID_VECTORS += [(None, [1.0, 1.0])]


def random_vectors(n_rows, n_dims, seed=0):
    points = (
        np.random.default_rng(seed).normal(size=(n_rows, n_dims)).astype(np.float32)
    )
    return list(enumerate(points.tolist()))


def reference_top_k(rows, queries, cost_fn, k=10):
    for query_id, query in queries:
        candidates = [
            (cost_fn(query, v), i)
            for i, v in rows
            if i != query_id and len(v) == len(query)
        ]
        yield from (
            (query_id, rank, i, c)
            for rank, (c, i) in enumerate(sorted(candidates)[:k], 1)
        )


def negative_product(a, b):
    return -sum(
        math.floor(1024 * x) * math.floor(1024 * y) for x, y in zip(a, b, strict=True)
    )


def test_exact_search_matches_brute_force_across_shards_and_blocks(spark_at_scale):
    rows = random_vectors(400, 21)
    rows += [(400 + i, rows[0][1]) for i in range(200)] + [
        (600, [0.0] * 21),
        (1, [-0.0001] * 21),
    ]
    rows += [(700, [1.0, 2.0]), (701, [3.0, -4.0]), (720, [5.0])]
    queries = [row for row in rows if row[0] % 20 == 0]
    vectors_df = add_conflicting_columns(
        table(spark_at_scale, VECTOR_SCHEMA, rows + rows[:30] + INVALID_VECTORS),
        "shard rank",
    )
    actual_df = top_inner_products(
        vectors_df, vectors_df.where("vec_id % 20 = 0"), shard_rows=150, block_rows=12
    )
    assert_same_rows(
        actual_df,
        [
            (*row, -cost)
            for *row, cost in reference_top_k(rows, queries, negative_product)
        ],
    )


def test_vectors_with_unique_ids_are_not_upcast_or_shuffled(spark, capsys):
    valid_df = valid_vectors(table(spark, VECTOR_SCHEMA, random_vectors(20, 3)))
    assert dict(valid_df.dtypes)["embedding"] == "array<float>"
    valid_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_valid_vectors_deduplicates_skewed_input(either_spark):
    rows = [*random_vectors(300, 3), (0, [1.0])]
    vectors_df = table(
        either_spark, VECTOR_SCHEMA, rows + rows[:1] * 300 + INVALID_VECTORS * 2
    )
    assert sorted(map(tuple, valid_vectors(vectors_df).collect())) == sorted(rows)


def test_search_preserves_double_precision(spark):
    rows = [(1, [1.0]), (2, [1 - 2.0**-40]), (3, [1 + 2.0**-41])]
    vectors_df = table(spark, "vec_id long, embedding array<double>", rows)
    neighbours = nearest_neighbours(build_index(vectors_df), vectors_df).collect()
    assert sorted(neighbours) == [*reference_top_k(rows, rows, math.dist)]
    expected = [
        (*row, -cost) for *row, cost in reference_top_k(rows, rows, negative_product)
    ]
    assert sorted(top_inner_products(vectors_df, vectors_df).collect()) == expected


def test_bounds_prune_most_candidates_before_reading_all_dimensions():
    class ReadCountingArray(np.ndarray):
        n_read = 0

        def take(self, indexes):
            ReadCountingArray.n_read += indexes.size
            return np.asarray(self).take(indexes)

    columns = np.random.default_rng(1).integers(-200, 200, (64, 5000))
    squared_norms = np.square(columns, dtype=float).sum(axis=0)
    query = columns[:, 0]
    candidates, scores = prune_candidates(
        columns.view(ReadCountingArray), squared_norms, np.arange(5000), query, 10
    )
    assert sorted(scores) == sorted(query @ columns)[-10:]
    assert np.array_equal(scores, query @ columns[:, candidates])
    assert ReadCountingArray.n_read < 0.7 * columns.size


def test_exact_search_raises_on_score_overflow(spark):
    vectors_df = table(spark, VECTOR_SCHEMA, [(1, [1e30]), (2, [1e30])])
    with pytest.raises(Exception, match="may not fit 64 bits"):
        top_inner_products(vectors_df, vectors_df).collect()


def test_graph_search_meets_recall_target_with_duplicates_and_dense_cluster(spark):
    rows = random_vectors(3000, 48)
    rows += [(3000 + i, rows[1][1]) for i in range(2000)]
    cluster = (
        np.float32(rows[2][1]) + np.float32(v) / 100
        for _, v in random_vectors(1000, 48, seed=1)
    )
    rows += list(enumerate((vector.tolist() for vector in cluster), 5000))
    vectors_df = table(spark, VECTOR_SCHEMA, rows)
    index = build_index(vectors_df, shard_rows=3000)
    queries_df = vectors_df.where("vec_id % 100 = 0")
    assert index.n_shards == 2
    assert sorted(
        i for node in index.nodes.select("vec_ids").collect() for i in node[0]
    ) == [*range(6000)]

    actual = {
        (q, i): score
        for q, _, i, score in nearest_neighbours(
            index, queries_df, block_rows=25
        ).collect()
    }
    expected = {(q, i) for q, _, i, _ in reference_top_k(rows, rows[::100], math.dist)}
    assert actual == pytest.approx(
        {(q, i): math.dist(rows[q][1], rows[i][1]) for q, i in actual}, rel=1e-12
    )
    recall = len(expected & actual.keys()) / len(expected)
    assert len(actual) == len(expected) and recall > 0.95
    assert measure_recall(index, queries_df) == pytest.approx(recall)


def test_graph_search_is_exact_on_small_edge_case_input(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [0.0, 1.0]),
        (3, [0.0, -1.0]),
        (4, [1.0, 0.0]),
        (5, [2.0**100, 1.0]),
        (6, [2.0]),
    ]
    vectors_df = table(
        spark, VECTOR_SCHEMA, [*rows, rows[0], (7, [0.0, -0.0]), *INVALID_VECTORS]
    )
    vectors_df = add_conflicting_columns(vectors_df, "shard width score")
    assert_same_rows(
        nearest_neighbours(build_index(vectors_df), vectors_df),
        reference_top_k(rows, rows, math.dist),
    )


def test_pruning_keeps_one_edge_per_direction_and_higher_alpha_adds_long_edges():
    points = np.array([[0], [1], [2], [-3], [100]], np.float32)

    def prune_neighbours(alpha):
        candidates = np.array([[4, 3, 2, 1, NO_NODE]])
        return robust_prune(points, np.array([0]), candidates, GraphParams(4, alpha))[
            0
        ].tolist()

    assert prune_neighbours(1.0) == [1, 3, NO_NODE, NO_NODE]
    assert prune_neighbours(1.2) == [1, 3, 4, NO_NODE]


def test_batched_pruning_matches_per_node_pruning():
    points = np.random.default_rng(2).integers(-50, 50, (400, 8)).astype(np.float32)
    nodes = np.arange(40)
    candidates = np.tile(np.arange(40, 400), (40, 1))
    per_node = [
        robust_prune(points, nodes[[i]], candidates[[i]], GraphParams()) for i in nodes
    ]
    assert np.array_equal(
        robust_prune(points, nodes, candidates, GraphParams()), np.vstack(per_node)
    )


def test_all_nodes_are_reachable_in_sparse_graph():
    points = np.float32([vector for _, vector in random_vectors(600, 16)])
    graph = build_graph(points, GraphParams(degree=2, beam=4, n_entries=1))
    assert sorted(beam_search(graph, points[:1], 600)[0]) == [*range(600)]


def test_empty_vectors_or_queries_return_no_rows(spark):
    empty_df = table(spark, VECTOR_SCHEMA, [])
    non_empty_df = table(spark, VECTOR_SCHEMA, random_vectors(3, 2))
    for vectors_df, queries_df in ((empty_df, non_empty_df), (non_empty_df, empty_df)):
        assert top_inner_products(vectors_df, queries_df).collect() == []
        assert nearest_neighbours(build_index(vectors_df), queries_df).collect() == []
