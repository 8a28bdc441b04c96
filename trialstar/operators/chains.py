"""Traversal of arbitrarily long chains in which each node has at most one outgoing edge.

Both operators use pointer jumping, so a chain of ``n`` nodes takes about ``log2(n)`` iterations
and is never collected into a single task. Cycles are allowed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from trialstar.operators.checkpoints import measure
from trialstar.operators.lookup import lookup
from trialstar.operators.reshape import union_all


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Resolve each node to its terminal: a target that is absent from ``node`` or has a self-loop.

    Args:
        edges: One row per ``node`` with its non-null ``target``.

    Returns:
        ``node``, ``end`` and the number of ``hops``. The last two are null if the path cycles.
    """
    node = col("node")
    target = col("target")
    resolved = col("arrived")
    initial = edges.selectExpr(
        "*", "bigint(node != target) AS hops", "node = target AS arrived"
    )
    paths = measure(initial, under_way=count_if(~resolved))
    # Each iteration resolves at least one terminating path, so no progress means only cycles remain.
    prev_unresolved = None
    while paths.figures["under_way"] not in (0, prev_unresolved):
        prev_unresolved = paths.figures["under_way"]
        next_hops = paths.select(
            node.alias("at"), struct(target, "hops", resolved).alias("next")
        )
        keyed_paths = paths.frame.withColumn("at", when(~resolved, target))
        advanced = lookup(keyed_paths, next_hops, "at").select(
            node,
            coalesce("next.target", target).alias("target"),
            (col("hops") + zeroifnull("next.hops")).alias("hops"),
            coalesce("next.arrived", lit(True)).alias("arrived"),
        )
        paths = measure(advanced, under_way=count_if(~resolved))
    return paths.frame.select(
        node,
        when(resolved, target).alias("end"),
        when(resolved, col("hops")).alias("hops"),
    )


def number_chain_nodes(edges: DataFrame) -> DataFrame:
    """Number each node by its earliest position on a path from a start node.

    Args:
        edges: One row per ``node`` with ``is_start`` and its ``target`` (another node or null).

    Returns:
        ``node`` and its 1-based position ``place``, for reachable nodes only.
    """
    node = col("node")
    target = col("target")
    pos = col("place")
    start_pos = when(col("is_start"), lit(1).cast("bigint")).alias("place")
    states = [measure(edges.select(node, target, start_pos), newly_met=count(pos))]
    while states[-1].figures["newly_met"]:
        stride = 2 ** (len(states) - 1)
        # Drop nodes that point past the end of their chain, so short chains finish early.
        active = states[-1].frame.where(target.isNotNull())
        reached = active.where(pos.isNotNull()).select(
            target.alias("node"), (pos + stride).alias("met_at")
        )
        next_hops = states[-1].select(node.alias("target"), target.alias("onward"))
        merged = (
            union_all([lookup(active, next_hops, "target"), reached])
            .groupBy(node)
            .agg(
                F.max("onward").alias("target"),
                least(F.min(pos), F.min("met_at")).alias("place"),
                (count(pos) == 0).alias("was_unmet"),
            )
        )
        states.append(
            measure(merged, newly_met=count_if(col("was_unmet") & pos.isNotNull()))
        )
    numbered = union_all(state.frame.where(pos.isNotNull()) for state in states)
    return numbered.groupBy(node).agg(F.min(pos).alias("place"))
