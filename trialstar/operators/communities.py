"""Community detection by label propagation with guaranteed convergence.

An edge's score is its strength times the weights of both endpoints. Every step increases the total
score of intra-community edges, which is a bounded integer, so no iteration limit is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from trialstar.functions.aggregates import sum_where, sums, top_by
from trialstar.operators.checkpoints import Measured, checkpoint, measure
from trialstar.operators.lookup import lookup


def find_communities(
    nodes: DataFrame, edges: DataFrame, min_size: int = 1
) -> DataFrame:
    """Assign each node a ``community`` that maximises the weighted votes of its neighbours.

    Args:
        nodes: One row per ``node`` with its positive integer vote ``weight``.
        edges: Undirected edges between ``a`` and ``b``, with a positive integer ``strength``.
        min_size: Smaller communities are merged into a neighbouring community, if there is one.

    Returns:
        ``node``, ``weight`` and ``community``. Each community is labelled with the node that casts
        the most votes within it.
    """
    labels = measure(nodes.select("node", "weight", col("node").alias("community")))
    symmetric_edges = edges.where("a != b").selectExpr(
        "stack(2, a, b, b, a) AS (node, other)", "strength"
    )
    weights = labels.select(col("node").alias("other"), "weight")
    graph = checkpoint(
        lookup(symmetric_edges, weights, "other")
        .groupBy("node", "other")
        .agg(F.sum(col("strength") * col("weight")).alias("votes"))
    )
    while True:
        labelled_edges = _join_endpoints(
            graph, labels.select("node", "community"), "node", "other"
        )
        if (moves := _improving_moves(labelled_edges)).n_rows:
            labels = _relabel(labels, _non_conflicting_moves(moves, graph), "node")
        elif (merges := _merge_targets(labelled_edges, labels, min_size)).n_rows:
            labels = _relabel(labels, merges, "community")
        else:
            return _relabel(
                labels, _community_names(labelled_edges, labels), "community"
            ).frame


def _join_endpoints(
    edges: DataFrame, attrs: Measured, src_col: str, dst_col: str
) -> DataFrame:
    """Inner join ``attrs`` to both endpoints, prefixing destination columns with ``other_``."""
    prefixed = (col(name).alias(f"other_{name}") for name in attrs.frame.columns[1:])
    dst_attrs = attrs.select(col(src_col).alias(dst_col), *prefixed)
    return lookup(lookup(edges, attrs, src_col, "inner"), dst_attrs, dst_col, "inner")


def _improving_moves(labelled_edges: DataFrame) -> Measured:
    """Find nodes that would get strictly more votes in a ``target`` community than in their own."""
    current_votes = sum_where(col("other_community") == col("community"), "votes")
    gain = (F.max("votes") - current_votes).alias("gain")
    return measure(
        labelled_edges.groupBy("node", "community", "other_community")
        .agg(*sums("votes"))
        .groupBy("node", "community")
        .agg(top_by("other_community", "votes").alias("target"), gain)
        .where("gain > 0")
    )


def _non_conflicting_moves(moves: Measured, graph: DataFrame) -> DataFrame:
    """Select moves that cannot reduce each other's gain, always including the highest-gain move.

    Two neighbours conflict only if one joins the community that the other leaves. The move with
    the lower gain is deferred.
    """
    pairs = _join_endpoints(graph, moves, "node", "other")
    conflicts = pairs.where("target = other_community OR community = other_target")
    deferred = conflicts.where(
        "gain < other_gain OR gain = other_gain AND node < other"
    )
    accepted = moves.frame.join(deferred.select("node").distinct(), "node", "left_anti")
    return accepted.select("node", "target")


def _merge_targets(
    labelled_edges: DataFrame, labels: Measured, min_size: int
) -> Measured:
    """Pick the most strongly connected larger ``target`` for each undersized community."""
    sizes = measure(labels.frame.groupBy("community").agg(count("*").alias("size")))
    community_edges = labelled_edges.groupBy("community", "other_community").agg(
        *sums("votes")
    )
    return measure(
        _join_endpoints(community_edges, sizes, "community", "other_community")
        .where(col("size") < min_size)
        .where("size < other_size OR size = other_size AND community < other_community")
        .groupBy("community")
        .agg(top_by("other_community", "votes").alias("target"))
    )


def _community_names(edges: DataFrame, labels: Measured) -> DataFrame:
    intra_edges = edges.where("community = other_community").select(
        "community", "other", "votes"
    )
    votes = intra_edges.union(labels.frame.select("community", "node", lit(0)))
    votes_by_node = votes.groupBy("community", "other").agg(*sums("votes"))
    return votes_by_node.groupBy("community").agg(
        top_by("other", "votes").alias("target")
    )


def _relabel(labels: Measured, targets: DataFrame | Measured, on: str) -> Measured:
    community = coalesce("target", "community").alias("community")
    return measure(
        lookup(labels.frame, targets, on).select("node", "weight", community)
    )
