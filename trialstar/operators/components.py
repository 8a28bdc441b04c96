"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from trialstar.operators.checkpoints import Measured, measure
from trialstar.operators.lookup import lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with a representative node of its connected component.

    Each iteration rehashes the nodes and merges every node into its lowest-hash neighbour, itself
    included. The graph shrinks by a roughly constant fraction each time, so even a long path takes
    a logarithmic number of iterations. A node's edges are only aggregated, never collected.

    Args:
        edges: Undirected edges between the nodes ``a`` and ``b``.

    Returns:
        ``node`` and ``component`` for every node that has an edge to another node.
    """
    graph = _deduplicate_edges(edges)
    merges: list[Measured] = []
    while graph.n_rows:
        merges.append(_min_neighbours(graph.frame, seed=len(merges)))
        graph = _deduplicate_edges(
            _relabel(_relabel(graph.frame, "a", merges[-1]), "b", merges[-1])
        )
    if not merges:
        return graph.frame.toDF("node", "component")
    labels = merges.pop()
    while merges:
        labels = measure(_relabel(merges.pop().frame, "component", labels))
    return labels.frame


def _deduplicate_edges(edges: DataFrame) -> Measured:
    """Remove self-loops and duplicate undirected edges."""
    non_loops = edges.where(col("a") != col("b"))
    canonical = non_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return measure(canonical.distinct())


def _min_neighbours(edges: DataFrame, seed: int) -> Measured:
    ranked_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*ranked_endpoints).alias("offer")
    )
    return measure(
        candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))
    )


def _relabel(df: DataFrame, column: str, labels: Measured) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    mapping = labels.select(col("node").alias(column), col("component").alias("label"))
    relabelled = lookup(df, mapping, column).withColumn(
        column, coalesce("label", column)
    )
    return relabelled.select(*df.columns)
