"""Exact top-k search by branch and bound over a columnar layout (de Vries et al., 2002)."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from trialstar.llm.vectors import (
    QUERY_BLOCK_ROWS,
    as_matrix,
    top_k_per_query,
    n_parts,
    search_shards,
    valid_vectors,
    with_shards,
)

SHARD_ROWS = 8192
DIMENSIONS_PER_BLOCK = 8

# Squared norms have floating-point error. Inflating them by this factor keeps the bounds valid.
_BOUND_TOLERANCE_FACTOR = 1 + 1e-9


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: float = 1024.0,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product, excluding the query's own id.

    Every component ``x`` is quantized to ``floor(scale * x)``, so scores are exact. Both tables
    have ``vec_id`` and ``embedding``, validated by :func:`~trialstar.llm.vectors.valid_vectors`,
    and only vectors of the same dimension are compared. Ties go to the smaller id. If the norms are
    large enough that a score could overflow 64 bits, an error is raised.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, with up to ``k`` rows per query.
    """
    n_shards = n_parts(vectors.count(), shard_rows)
    shards = with_shards(valid_vectors(vectors), n_shards)
    search = partial(_search_shard, k=k, scale=scale)
    candidates = search_shards(
        shards, n_shards, valid_vectors(queries), search, "long", block_rows
    )
    return top_k_per_query(candidates, k, desc("score"))


def prune_candidates(
    columns: np.ndarray,
    sq_norms: np.ndarray,
    candidates: np.ndarray,
    query: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``candidates`` that may be in the top ``k``, and their exact scores.

    Scores accumulate over blocks of dimensions, by descending query magnitude. By Cauchy-Schwarz,
    the remaining dimensions add at most the product of the two remaining norms. Fully scoring the
    current top ``k`` gives a lower bound on the ``k``-th score, and candidates that cannot reach it
    are pruned.

    Args:
        columns: One row per dimension, one column per vector.
        sq_norms: Each vector's squared L2 norm.
    """
    order = np.argsort(-np.abs(query), kind="stable")
    scores = np.zeros(len(candidates), np.int64)
    remaining = sq_norms[candidates] * _BOUND_TOLERANCE_FACTOR
    threshold = -np.inf
    for start in range(0, len(order), DIMENSIONS_PER_BLOCK):
        block, tail = np.split(order[start:], [DIMENSIONS_PER_BLOCK])
        values = columns.take(block[:, None] * columns.shape[1] + candidates)
        scores += np.einsum("d,dn->n", query[block], values)
        remaining -= np.einsum("dn,dn->n", values, values, dtype=float)
        if len(candidates) > k:
            top_k = np.argpartition(scores, -k)[-k:]
            full_scores = (
                scores[top_k] + query[tail] @ columns[tail[:, None], candidates[top_k]]
            )
            threshold = max(threshold, int(full_scores.min()))
            tail_bound = np.sqrt(remaining * np.square(query[tail], dtype=float).sum())
            keep = np.flatnonzero(tail_bound >= threshold - scores)
            candidates = candidates[keep]
            scores = scores[keep]
            remaining = remaining[keep]
    return candidates, scores


def _search_shard(
    shard: pa.Table, query_ids: np.ndarray, queries: np.ndarray, k: int, scale: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    ids = shard["vec_id"].to_numpy()
    points = np.floor(scale * as_matrix(shard["embedding"]))
    queries = np.floor(scale * queries)
    sq_norms = np.square(points).sum(axis=1)
    if (
        max(sq_norms.max(), 1) * max(np.square(queries).sum(axis=1).max(), 1)
        >= 2.0**124
    ):
        raise OverflowError(f"inner products at the scale {scale} may not fit 64 bits")
    columns = points.T.astype(np.int64, order="C")
    for query_id, query in zip(query_ids, queries.astype(np.int64), strict=True):
        eligible = np.flatnonzero(ids != query_id)
        candidates, scores = prune_candidates(columns, sq_norms, eligible, query, k)
        top_k = np.lexsort((ids[candidates], -scores))[:k]
        yield ids[candidates[top_k]], scores[top_k]
