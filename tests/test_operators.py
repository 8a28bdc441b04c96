"""Test generic operators against single-task Spark equivalents and brute-force references."""

import itertools
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    asc_nulls_last,
    col,
    desc,
    expr,
    lag,
    lead,
    lit,
    spark_partition_id,
)

from tests import brute_force
from tests.builders import frame
from tests.compare import assert_same_rows
from trialstar.operators import ordering
from trialstar.operators.chains import find_terminal_nodes, number_chain_nodes
from trialstar.operators.checkpoints import checkpoint, measure, staging
from trialstar.operators.checks import Check, Field, run_checks
from trialstar.operators.communities import find_communities
from trialstar.operators.components import connected_components
from trialstar.operators.lookup import (
    BROADCAST_LIMIT_KEY,
    lookup,
    lookup_wide,
    map_array_elements,
)
from trialstar.operators.reconcile import reconcile
from trialstar.operators.regression import fit_logistic
from trialstar.operators.similarity import one_edit_links, edit_distance_join


def random_texts(seed, count, max_length):
    rng = random.Random(seed)
    return {
        "".join(rng.choices("abé\U0001d6fd", k=rng.randint(0, max_length)))
        for _ in range(count)
    }


def test_measure_returns_size_and_metrics(spark):
    df = spark.range(10).selectExpr(
        "id", "repeat('x', 1000) AS text", "array(id) AS list"
    )
    measured = measure(df, top=F.max("id"))
    assert (measured.n_rows, measured.figures) == (10, {"top": 9})
    assert 10_000 < measured.n_bytes < 11_000
    assert measure(df.where("id < 0"), top=F.max("id")).figures == {"top": None}


def test_checkpoint_is_readable_after_source_is_overwritten(spark, tmp_path):
    spark.range(100).write.parquet(f"{tmp_path}/input")
    checkpointed = checkpoint(spark.read.parquet(f"{tmp_path}/input"))
    spark.range(0).write.parquet(f"{tmp_path}/input", mode="overwrite")
    assert checkpointed.count() == 100
    assert b"ReliableCheckpointRDD" in checkpointed.rdd.toDebugString()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(either_spark, how):
    key = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    df = either_spark.range(0, 600, numPartitions=8).selectExpr("id", key)
    values = [(7, "a"), (7, "b"), (4, "c"), (None, "d")]
    table = frame(either_spark, "key int, value string", values)
    assert_same_rows(
        lookup(df, table, "key", how), df.join(table, "key", how).collect()
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_spreads_hot_key_across_partitions(spark_at_scale, hot_key):
    df = spark_at_scale.range(0, 24_000, numPartitions=16).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    joined = lookup(
        df, spark_at_scale.range(100).selectExpr("id AS key", "id AS value"), "key"
    )
    partition_sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 24_000
    assert max(partition_sizes) < 24_000 / 6


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_shuffles_each_side_once(spark_at_scale, how):
    df = spark_at_scale.range(600).selectExpr("if(id % 3 = 0, 7, id) AS key")
    joined = lookup(df, spark_at_scale.range(9).toDF("key"), "key", how)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan
    assert plan.count("Exchange ") == 2


@pytest.mark.parametrize(("n_rows", "is_broadcast"), [(10, True), (1000, False)])
def test_lookup_broadcasts_only_when_measured_size_is_within_limit(
    spark, n_rows, is_broadcast
):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_KEY, "1000")
    joined = lookup(
        session.range(5000), session.range(n_rows).withColumn("one", lit(1)), "id"
    )
    assert (
        "Broadcast" in joined._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_lookup_matches_plain_join_when_only_key_hashes_fit_broadcast_limit(spark, how):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_KEY, "1000")
    df = session.range(600).selectExpr("nullif(id % 50, 3) AS id")
    wide_df = session.range(10).withColumn("text", lit("x" * 500))
    assert_same_rows(
        lookup(df, wide_df, "id", how), df.join(wide_df, "id", how).collect()
    )


def test_lookup_wide_shuffles_only_rows_with_rare_keys(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_KEY, "300")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    keys = [*range(100), *[3, 4, None] * 50]
    df = frame(session, "key int", zip(keys))
    joined = lookup_wide(
        df, session.range(90).selectExpr("int(id) AS key", "-id"), ["key"]
    )
    assert [row.key for row in joined.head(102)].count(3) == 51
    assert_same_rows(
        joined, [(key, -key if key in range(90) else None) for key in keys]
    )


def test_map_array_elements_applies_mapping_once_and_deduplicates(either_spark):
    mapping = frame(
        either_spark, "old string, new string", [("a", "b"), ("b", "c"), ("é", "b")]
    )
    rows = [(1, ["a", "é", "b", "x"]), (2, []), (2, [])]
    mapped = map_array_elements(
        frame(either_spark, "id int, names array<string>", rows), "names", mapping
    )
    assert_same_rows(
        mapped.select("id", array_sort("names")), [(1, ["b", "c", "x"]), *rows[1:]]
    )


def test_staging_cleans_up_only_its_own_directory_on_failure(spark):
    with pytest.raises(ZeroDivisionError), staging(spark.range(3)) as df:
        file = Path.from_uri(df.inputFiles()[0])
        assert file.exists() and df.count() / 0
    assert not file.parents[1].exists() and file.parents[2].exists()


def test_communities_converge_and_meet_min_size_unless_isolated(spark):
    rng = random.Random(2)
    weights = {node: rng.randint(1, 3) for node in range(83)}
    edges = [(*rng.sample(range(60), 2), rng.randint(1, 3)) for _ in range(90)]
    # With synchronous updates, labels in this bipartite subgraph would oscillate forever.
    edges += [(a, b, 1) for a in range(60, 70) for b in range(70, 80)] + [(80, 81, 1)]
    actual = find_communities(
        frame(spark, "node int, weight int", weights.items()),
        frame(spark, "a int, b int, strength int", edges),
        min_size=5,
    )
    community = dict(actual.select("node", "community").collect())
    sizes = Counter(community.values())
    components = brute_force.components(e[:2] for e in edges)
    for node, label in community.items():
        votes = Counter({label: 0})
        for *endpoints, strength in (edge for edge in edges if node in edge[:2]):
            votes[community[sum(endpoints) - node]] += (
                strength * weights[sum(endpoints) - node]
            )
        assert votes[label] == max(votes.values()) and community[label] == label
        assert sizes[label] >= min(
            5, len(next((c for c in components if node in c), [node]))
        )


def test_lookup_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        lookup(spark.range(1), spark.range(1), "id", "full")


def test_row_numbers_are_consecutive_in_code_point_order(either_spark):
    names = sorted(random_texts(1, 500, 6) | {"Z", "Ｖ"}) + [None]
    df = frame(either_spark, "name string", zip(reversed(names)))
    numbered = ordering.number_rows(df, [asc_nulls_last("name")], "n", start=10)
    assert_same_rows(numbered, [(name, n) for n, name in enumerate(names, 10)])


def test_sorted_groups_match_native_window_functions(either_spark):
    df = either_spark.range(900).selectExpr(
        "if(id % 3 > 0, 20, id % 41) AS key", "id", "nullif(id % 7, 3) AS value"
    )
    # The filter removes all of the hot key's rows from several of its slices.
    predicate = expr("id < 200 OR id > 700")
    value = col("value")
    actual = (
        ordering.SortedGroups.of(df, ["key"], ["id"])
        .with_columns(before=ordering.lag(value), total=ordering.group_sum(value))
        .where(predicate)
        .with_columns(
            after=ordering.lead(value), so_far=ordering.running_sum(col("id"))
        )
    )
    group_window = Window.partitionBy("key")
    ordered_window = group_window.orderBy("id")
    expected = (
        df.select("*", lag(value).over(ordered_window), F.sum(value).over(group_window))
        .where(predicate)
        .select("*", lead(value).over(ordered_window), F.sum("id").over(ordered_window))
    )
    assert_same_rows(actual.rows(), expected.collect())


def test_first_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 90, numPartitions=3).withColumn("key", col("id") % 2)
    first = ordering.first_per_key(df, ["key"], [desc("id")])
    assert_same_rows(first, [(88, 0), (89, 1)])
    assert (
        "row_number(), 1, Partial"
        in first._jdf.queryExecution().executedPlan().toString()
    )


def test_terminal_nodes_match_sequential_traversal(either_spark):
    links = {i: i + 1 for i in range(70)} | {
        100: 101,
        101: 102,
        102: 100,
        103: 100,
        104: 104,
    }
    links |= {105: 104, 106: 107, 107: 106} | dict.fromkeys(range(200, 260), 5)

    def walk(node):
        for hops in range(len(links) + 1):
            if links.get(node, node) == node:
                return node, hops
            node = links[node]
        return None, None

    terminals = find_terminal_nodes(
        frame(either_spark, "node bigint, target bigint", links.items())
    )
    assert_same_rows(terminals, [(node, *walk(node)) for node in links])


def test_chain_nodes_are_numbered_by_first_visit(either_spark):
    cyclic = [(i, i + 1 if i < 40 else 7, i == 1) for i in range(1, 41)]
    others = [(100, None, True), (101, 20, False), (102, 103, False), (103, 102, False)]
    links = frame(
        either_spark, "node bigint, target bigint, is_start boolean", cyclic + others
    )
    assert_same_rows(
        number_chain_nodes(links), [(i, i) for i in range(1, 41)] + [(100, 1)]
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(200)]
    edges += [
        (rng.randrange(2000, 2150), rng.randrange(2150, 2300)) for _ in range(150)
    ]
    labels = connected_components(
        frame(spark, "a bigint, b bigint", edges * 2)
    ).collect()
    assert len(labels) == len({node for edge in edges for node in edge})
    by_label = itertools.groupby(
        sorted(labels, key=lambda row: row[1]), lambda row: row[1]
    )
    actual = {frozenset(row.node for row in members) for _, members in by_label}
    assert actual == brute_force.components(edges)


def test_one_edit_links_yield_same_components_as_brute_force(either_spark):
    texts = {text for text in random_texts(3, 500, 7) if len(text) > 3} | {
        "x" * 3000,
        "x" * 2999,
    }
    short = [text for text in texts if len(text) < 10]
    pairs = [
        p for p in itertools.combinations(short, 2) if brute_force.levenshtein(*p) == 1
    ]
    links = one_edit_links(frame(either_spark, "text string", zip(texts))).collect()
    pairs.append(("x" * 3000, "x" * 2999))
    assert brute_force.components(links) == brute_force.components(pairs)


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_edit_distance_join_finds_all_pairs_within_limit(spark, limit):
    probes = random_texts(4, 250, 9)
    targets = random_texts(5, 120, 9)
    actual = edit_distance_join(
        frame(spark, "probe string", zip(probes)),
        frame(spark, "target string", zip(targets)),
        limit,
    )
    distances = ((p, t, brute_force.levenshtein(p, t)) for p in probes for t in targets)
    assert_same_rows(actual, [row for row in distances if row[2] <= limit])


@pytest.mark.parametrize("separable", [False, True])
def test_logistic_regression_converges_to_zero_gradient(spark, separable):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(300, 4)) * (rng.random((300, 4)) < 0.6)
    n = rng.integers(1, 50, 300)
    positives = (
        n * (x[:, 0] > 1.5)
        if separable
        else rng.binomial(n, 1 / (1 + np.exp(-x[:, 0])))
    )
    rows = [
        (np.flatnonzero(r) + 1, r[r != 0], k, p) for r, k, p in zip(x, n, positives)
    ]
    schema = "indices array<int>, values array<double>, n bigint, positives bigint"
    weights = fit_logistic(frame(spark, schema, rows), n_features=4)

    design = np.column_stack([np.ones(300), x])
    gradient = design.T @ (n / (1 + np.exp(-design @ weights)) - positives) + [
        0,
        *weights[1:],
    ]
    assert np.abs(gradient).max() < 1e-6


def test_checks_count_each_kind_of_failure(spark):
    tables = {
        "parent": frame(spark, "id bigint", zip([1, 1, 1, 2, None, None])),
        "child": frame(spark, "parent_id bigint", zip([1, 3, 3, -4, 0, None])),
    }
    key = Field("parent", "id")
    foreign_key = Field("child", "parent_id")
    checks = [Check(test, key) for test in ("not_null", "unique", "not_negative")]
    checks += [
        Check("relationships", foreign_key, key),
        Check("not_negative", foreign_key),
    ]
    assert_same_rows(
        run_checks(tables, checks),
        [
            ("parent", "id", "not_null", 2, False),
            ("parent", "id", "unique", 1, False),
            ("parent", "id", "not_negative", 0, True),
            ("child", "parent_id", "relationships", 4, False),
            ("child", "parent_id", "not_negative", 1, False),
        ],
    )


@pytest.mark.parametrize("test", ["relationships", "positive"])
def test_incomplete_and_unknown_checks_are_rejected(test):
    with pytest.raises(ValueError):
        Check(test, Field("table", "column"))


def test_reconcile_keeps_unmatched_keys_from_both_sides(spark):
    source = frame(spark, "key string, value bigint", [("a", 1), ("b", 2), ("c", 3)])
    report = frame(spark, "key string, value bigint", [("a", 1), ("b", 5), ("d", 4)])
    assert_same_rows(
        reconcile(source, report, ["key"], lit(0)),
        [("a", 1, 1, True), ("b", 2, 5, False), ("c", 3, 0, False), ("d", 0, 4, False)],
    )
