"""Exact top-k search over sparse vectors in a block-max inverted index (Ding and Suel, 2011)."""

import numpy as np

from trialstar.llm.batches import expand_ranges

BLOCK_ROWS = 64

_INITIAL_BATCH_BLOCKS = 4


class BlockMaxIndex:
    """Posting lists of positive weights, split into runs at row blocks shared by all terms.

    Each run stores its maximum weight, so a query can bound a block's scores without reading it.
    """

    def __init__(
        self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int
    ):
        order = np.lexsort((rows, terms))
        self._rows = rows[order]
        self._weights = weights[order]
        terms = terms[order]
        blocks = self._rows // BLOCK_ROWS
        self._run_start = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        self._run_length = np.diff(self._run_start, append=len(order))
        self._run_block = blocks[self._run_start]
        self._run_max = np.maximum.reduceat(self._weights, self._run_start)
        self._first_run = np.searchsorted(
            terms[self._run_start], np.arange(n_terms + 1)
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``k`` rows with the highest positive inner product, and their scores.

        Blocks are scored by descending upper bound, in batches that double in size, until no
        remaining block can reach the ``k``-th score. Ties go to the lower row index.
        """
        n_runs = self._first_run[terms + 1] - self._first_run[terms]
        runs = expand_ranges(self._first_run[terms], n_runs)
        query_weights = np.repeat(weights, n_runs)
        blocks = self._run_block[runs]
        upper_bounds = np.bincount(blocks, query_weights * self._run_max[runs])
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        rows = np.empty(0, int)
        scores = np.empty(0)
        batch_size = _INITIAL_BATCH_BLOCKS
        while len(pending):
            in_batch = np.isin(blocks, pending[:batch_size], kind="table")
            new_rows, new_scores = self._scores(runs[in_batch], query_weights[in_batch])
            rows = np.append(rows, new_rows)
            scores = np.append(scores, new_scores)
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            if len(rows) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return rows, scores

    def _scores(
        self, runs: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = self._run_length[runs]
        postings = expand_ranges(self._run_start[runs], lengths)
        rows, inverse = np.unique(self._rows[postings], return_inverse=True)
        return rows, np.bincount(
            inverse, np.repeat(query_weights, lengths) * self._weights[postings]
        )
