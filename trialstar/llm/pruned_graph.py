"""NumPy implementation of a per-shard Vamana-style neighbour graph (Subramanya et al., 2019).

Search and robust pruning are vectorized, so each array operation processes a whole batch.
Node lists are stored as matrix rows padded with ``NO_NODE``.
"""

from dataclasses import dataclass

import numpy as np

NO_NODE = -1

_BATCH_SIZE = 256
_MAX_DISTANCES_PER_BATCH = 2**21
# Each beam slot packs the distance, node ID and expanded flag into one sortable int64.
_EMPTY_SLOT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphParams:
    """Graph construction parameters.

    Attributes:
        degree: Maximum out-degree after pruning. A node is pruned again above 1.5 times this value.
        alpha: An edge is pruned if a selected neighbour is this many times closer to its target.
        beam: Beam width used when searching for candidate neighbours.
        n_entries: Number of search entry points. Using several keeps searches from getting stuck
            in a dense cluster.
    """

    degree: int = 32
    alpha: float = 1.2
    beam: int = 48
    n_entries: int = 16


@dataclass
class Graph:
    """A neighbour graph with float32 points, outgoing adjacency lists and search entry points."""

    points: np.ndarray
    edges: np.ndarray
    entries: np.ndarray


def build_graph(points: np.ndarray, params: GraphParams) -> Graph:
    """Build a graph by inserting distinct, shuffled ``points`` in batches that double in size.

    Unreachable nodes are added as entry points, so every node is reachable in the result.
    """
    edges = np.full((len(points), params.degree + params.degree // 2), NO_NODE)
    n_inserted = 1
    while n_inserted < len(points):
        graph = Graph(points, edges, np.arange(min(n_inserted, params.n_entries)))
        new_nodes = np.arange(
            n_inserted, min(n_inserted + min(n_inserted, _BATCH_SIZE), len(points))
        )
        _, visited = _search_batch(graph, points[new_nodes], params.beam)
        edges[new_nodes, : params.degree] = robust_prune(
            points, new_nodes, visited, params
        )
        _add_reverse_edges(graph, new_nodes, params)
        n_inserted += len(new_nodes)
    entries = np.arange(min(len(points), params.n_entries))
    return Graph(
        points, edges, np.union1d(entries, _find_unreachable_nodes(edges, entries))
    )


def beam_search(graph: Graph, queries: np.ndarray, width: int) -> np.ndarray:
    """Return the ``width`` approximate nearest neighbours of each query, nearest first."""
    batches = (
        queries[start : start + _BATCH_SIZE]
        for start in range(0, len(queries), _BATCH_SIZE)
    )
    return np.vstack([_search_batch(graph, batch, width)[0] for batch in batches])


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, params: GraphParams
) -> np.ndarray:
    """Select each node's nearest candidates that are not occluded by an already selected neighbour.

    The first pass uses the strict rule so that inter-cluster edges are retained. The second pass
    relaxes the rule by ``alpha`` to fill the remaining slots.
    """
    if (
        len(nodes) > 1
        and candidates.size * candidates.shape[1] > _MAX_DISTANCES_PER_BATCH
    ):
        halves = zip(
            np.array_split(nodes, 2), np.array_split(candidates, 2), strict=True
        )
        return np.vstack([robust_prune(points, *half, params) for half in halves])
    diffs = points.take(candidates, axis=0)
    diffs -= points[nodes, None]
    gram = diffs @ diffs.transpose(0, 2, 1)
    node_sq_dist = np.einsum("ncc->nc", gram).copy()
    # Give padding a distance of zero to the selected neighbours so that both passes exclude it.
    selected_sq_dist = np.where(candidates == NO_NODE, 0, np.inf).astype(np.float32)
    selected = np.full((len(nodes), params.degree), NO_NODE)
    n_selected = np.zeros(len(nodes), int)
    all_rows = np.arange(len(nodes))
    for factor in (1.0, params.alpha**2):
        while True:
            is_eligible = factor * selected_sq_dist > node_sq_dist
            best = np.where(is_eligible, node_sq_dist, np.inf).argmin(axis=1)
            rows = np.flatnonzero(
                is_eligible[all_rows, best] & (n_selected < params.degree)
            )
            if not len(rows):
                break
            best = best[rows]
            selected[rows, n_selected[rows]] = candidates[rows, best]
            n_selected[rows] += 1
            best_sq_dist = (
                node_sq_dist[rows]
                + node_sq_dist[rows, best, None]
                - 2 * gram[rows, best]
            )
            selected_sq_dist[rows] = np.minimum(selected_sq_dist[rows], best_sq_dist)
    return selected


def _search_batch(
    graph: Graph, queries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's final beam and the nodes expanded during its search."""
    beam = np.full((len(queries), width), _EMPTY_SLOT)
    # Each query has one seen flag per node, preceded by an always-set sentinel flag for NO_NODE.
    n_flags = len(graph.points) + 1
    is_seen = np.zeros(len(queries) * n_flags, bool)
    is_seen[::n_flags] = True
    active = np.arange(len(queries))
    candidates = np.tile(graph.entries, (len(queries), 1))
    visited = []
    while len(active):
        flag_idx = candidates + (active * n_flags - NO_NODE)[:, None]
        unseen = np.flatnonzero(~is_seen.take(flag_idx))
        is_seen[flag_idx.take(unseen)] = True
        query_idx = active.take(unseen // candidates.shape[1])
        node_ids = candidates.take(unseen)
        diffs = graph.points.take(node_ids, axis=0)
        diffs -= queries.take(query_idx, axis=0)
        distance_bits = (
            np.einsum("nd,nd->n", diffs, diffs).view(np.int32).astype(np.int64)
        )
        new_slots = np.full(candidates.shape, _EMPTY_SLOT)
        new_slots.put(unseen, distance_bits << 32 | node_ids << 1)
        beam[active] = best = np.sort(np.hstack([beam[active], new_slots]), axis=1)[
            :, :width
        ]

        is_unexpanded = best & 1 == 0
        has_unexpanded = is_unexpanded.any(axis=1)
        active = active[has_unexpanded]
        slot_idx = is_unexpanded[has_unexpanded].argmax(axis=1)
        beam[active, slot_idx] |= 1
        visited.append(np.full(len(queries), NO_NODE))
        visited[-1][active] = expanded = _decode_node_ids(beam[active, slot_idx])
        candidates = graph.edges[expanded]
    return np.where(
        beam == _EMPTY_SLOT, NO_NODE, _decode_node_ids(beam)
    ), np.column_stack(visited)


def _decode_node_ids(slots: np.ndarray) -> np.ndarray:
    return (slots & 0xFFFFFFFF) >> 1


def _add_reverse_edges(
    graph: Graph, new_nodes: np.ndarray, params: GraphParams
) -> None:
    """Add edges back to ``new_nodes`` from their neighbours and prune overflowing adjacency lists."""
    row, column = np.nonzero(graph.edges[new_nodes] != NO_NODE)
    targets = graph.edges[new_nodes[row], column]
    order = np.argsort(targets, kind="stable")
    neighbours, first_idx, inverse = np.unique(
        targets[order], return_index=True, return_inverse=True
    )
    degrees = (graph.edges[neighbours] != NO_NODE).sum(axis=1)
    slot_idx = degrees[inverse] + np.arange(len(order)) - first_idx[inverse]
    n_slots = graph.edges.shape[1]
    adjacency = np.full((len(neighbours), max(slot_idx.max(), n_slots) + 1), NO_NODE)
    adjacency[:, :n_slots] = graph.edges[neighbours]
    adjacency[inverse, slot_idx] = new_nodes[row[order]]
    graph.edges[neighbours] = adjacency[:, :n_slots]

    lengths = (adjacency != NO_NODE).sum(axis=1)
    overflowing = np.argsort(-lengths, kind="stable")[
        : np.count_nonzero(lengths > n_slots)
    ]
    for start in range(0, len(overflowing), _BATCH_SIZE):
        batch = overflowing[start : start + _BATCH_SIZE]
        pruned = robust_prune(
            graph.points,
            neighbours[batch],
            adjacency[batch, : lengths[batch[0]]],
            params,
        )
        graph.edges[neighbours[batch]] = NO_NODE
        graph.edges[neighbours[batch], : params.degree] = pruned


def _find_unreachable_nodes(edges: np.ndarray, entries: np.ndarray) -> np.ndarray:
    is_reached = np.zeros(len(edges) + 1, bool)
    is_reached[NO_NODE] = True
    frontier = entries
    while len(frontier):
        is_reached[frontier] = True
        neighbours = edges[frontier]
        frontier = np.unique(neighbours[~is_reached[neighbours]])
    return np.flatnonzero(~is_reached)
