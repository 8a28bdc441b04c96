"""Approximate nearest neighbour search using one robust-pruned graph per vector shard."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, exists

from trialstar.llm.batches import to_list_array, expand_ranges
from trialstar.llm.pruned_graph import (
    NO_NODE,
    Graph,
    GraphParams,
    beam_search,
    build_graph,
)
from trialstar.llm.vectors import (
    QUERY_BLOCK_ROWS,
    as_matrix,
    top_k_per_query,
    n_parts,
    search_shards,
    valid_vectors,
    with_shards,
)
from trialstar.operators.checkpoints import checkpoint

SHARD_ROWS = 4096
BEAM_WIDTH = 64

_NODE_SCHEMA = (
    "width int, shard int, node int, vec_ids array<long>, embedding {embedding}, "
    "neighbours array<int>, is_entry boolean"
)


@dataclass(frozen=True)
class GraphIndex:
    """The graphs of all shards, as a table that can be saved and reloaded.

    Attributes:
        nodes: One row per distinct vector in a shard, with its ``vec_ids`` and ``neighbours``.
    """

    nodes: DataFrame
    n_shards: int


def build_index(
    vectors: DataFrame,
    params: GraphParams = GraphParams(),
    shard_rows: int = SHARD_ROWS,
) -> GraphIndex:
    """Build a graph index over ``vec_id`` and ``embedding``, in shards of about ``shard_rows``.

    Rows are validated by :func:`~trialstar.llm.vectors.valid_vectors`, and zero vectors are also
    excluded. Duplicate vectors within a shard share a node, so no edges are wasted on linking them
    to each other.
    """

    def build_shard(shard: pa.Table) -> pa.Table:
        return _build_shard_nodes(shard, params)

    n_shards = n_parts(vectors.count(), shard_rows)
    shards = with_shards(_filter_nonzero_vectors(vectors), n_shards).repartitionById(
        n_shards, "shard"
    )
    schema = _NODE_SCHEMA.format_map(dict(shards.dtypes))
    nodes = shards.groupBy("width", "shard").applyInArrow(build_shard, schema)
    return GraphIndex(checkpoint(nodes), n_shards)


def nearest_neighbours(
    index: GraphIndex,
    queries: DataFrame,
    k: int = 10,
    beam: int | None = BEAM_WIDTH,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Search all shards for each query's ``k`` approximate nearest neighbours.

    ``queries`` is validated like the indexed table, and only vectors of the same dimension are
    compared. The query's own id is excluded, and ties go to the smaller id.

    Args:
        beam: Beam width. ``None`` runs an exact brute-force search instead.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` (the Euclidean distance in double
        precision), with up to ``k`` rows per query.
    """
    search = partial(_search_shard, k=k, beam=beam and max(beam, k + 1))
    candidates = search_shards(
        index.nodes,
        index.n_shards,
        _filter_nonzero_vectors(queries),
        search,
        "double",
        block_rows,
    )
    return top_k_per_query(candidates, k, asc("score"))


def measure_recall(
    index: GraphIndex, queries: DataFrame, k: int = 10, beam: int = BEAM_WIDTH
) -> float:
    """Return recall@k against brute-force search, or 1 if there are no true neighbours."""
    exact = checkpoint(nearest_neighbours(index, queries, k, beam=None))
    approximate = nearest_neighbours(index, queries, k, beam)
    missed = exact.join(approximate, ["query_id", "vec_id"], "left_anti")
    return 1 - missed.count() / max(exact.count(), 1)


def _filter_nonzero_vectors(df: DataFrame) -> DataFrame:
    return valid_vectors(df).where(exists("embedding", lambda x: x != 0))


def _build_shard_nodes(shard: pa.Table, params: GraphParams) -> pa.Table:
    """Build a shard's graph as a node table. The result is independent of input row order."""
    distinct, inverse = np.unique(
        as_matrix(shard["embedding"]), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(0).permutation(len(distinct))
    points = distinct[permutation]
    row_to_node = np.argsort(permutation)[inverse]
    graph = build_graph(_rescale_to_float32(points, points), params)

    ids = shard["vec_id"].to_numpy()
    node = np.arange(len(points), dtype=np.int32)
    order = np.lexsort((ids, row_to_node))
    return pa.table(
        {
            "width": shard["width"][: len(node)],
            "shard": shard["shard"][: len(node)],
            "node": node,
            "vec_ids": to_list_array(row_to_node[order], ids[order], len(node)),
            "embedding": _matrix_to_list_array(points).cast(shard["embedding"].type),
            "neighbours": _matrix_to_list_array(graph.edges.astype(np.int32)),
            "is_entry": np.isin(node, graph.entries),
        }
    )


def _search_shard(
    shard: pa.Table,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    beam: int | None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    shard = shard.sort_by("node")
    points = as_matrix(shard["embedding"])
    id_lists = shard["vec_ids"].combine_chunks()
    all_ids = id_lists.values.to_numpy()
    offsets = id_lists.offsets.to_numpy()
    if beam:
        edges = as_matrix(shard["neighbours"], np.int64)
        graph = Graph(
            _rescale_to_float32(points, points),
            edges,
            np.flatnonzero(shard["is_entry"]),
        )
        beams = beam_search(graph, _rescale_to_float32(queries, points), beam)
    else:
        beams = np.broadcast_to(np.arange(len(points)), (len(queries), len(points)))
    for query_id, query, candidates in zip(query_ids, queries, beams, strict=True):
        nodes = candidates[candidates != NO_NODE]
        n_ids = np.minimum(offsets[nodes + 1] - offsets[nodes], k + 1)
        ids = all_ids[expand_ranges(offsets[nodes], n_ids)]
        distances = np.repeat(np.linalg.norm(points[nodes] - query, axis=1), n_ids)
        order = np.lexsort((ids, distances))
        top_k = order[ids[order] != query_id][:k]
        yield ids[top_k], distances[top_k]


def _rescale_to_float32(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Centre and scale ``vectors`` by the median and spread of ``points`` to fit float32."""
    centre = np.median(points, axis=0)
    spread = np.median(np.abs(points - centre).max(axis=1)) or 1.0
    return ((vectors - centre) / spread).clip(-1e12, 1e12).astype(np.float32)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
