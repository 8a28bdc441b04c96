"""Brute-force reference implementations for verifying the distributed operators."""

from collections.abc import Hashable, Iterable


def levenshtein(left: str, right: str) -> int:
    """Return the edit distance in Unicode code points."""
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[j - 1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    """Return the connected components of an undirected graph as sets of nodes."""
    component_by_node: dict[Hashable, frozenset] = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())
