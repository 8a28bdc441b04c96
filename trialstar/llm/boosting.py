"""Gradient-boosted trees with logistic loss (Friedman, 2001) for small integer features."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from trialstar.llm.calibration import sigmoid

# Features are integers in [0, N_BINS), so they need no binning.
N_BINS = 64

_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node 1 is the root; node i has children 2i and 2i + 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit each tree, level by level, to the residuals of the previous trees."""
        n_leaves = 2**depth
        model = cls(
            *np.zeros((2, n_trees, n_leaves), int), np.zeros((n_trees, n_leaves))
        )
        columns = inputs.T.astype(np.intp, order="C")
        margins = np.zeros(len(inputs))
        for features, thresholds, leaves in model.trees():
            probabilities = sigmoid(margins)
            residuals = labels - probabilities
            hessians = probabilities * (1 - probabilities)
            node = np.ones(len(inputs), np.intp)
            for width in 2 ** np.arange(depth):
                level = slice(width, 2 * width)
                features[level], thresholds[level] = _find_best_splits(
                    columns, node - width, width, residuals, hessians
                )
                node = _descend(inputs, node, features, thresholds)
            leaf = node - n_leaves
            leaves[:] = learning_rate * np.bincount(leaf, residuals, n_leaves)
            leaves /= np.bincount(leaf, hessians, n_leaves) + _LEAF_PENALTY
            margins += leaves[leaf]
        return model

    def trees(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Iterate over each tree's split features, thresholds and leaf values."""
        return zip(self.features, self.thresholds, self.leaves, strict=True)

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        """Predict the log odds for each row of ``inputs``."""
        n_leaves = self.leaves.shape[1]
        total = np.zeros(len(inputs))
        for features, thresholds, leaves in self.trees():
            node = np.ones(len(inputs), np.intp)
            for _ in range(n_leaves.bit_length() - 1):
                node = _descend(inputs, node, features, thresholds)
            total += leaves[node - n_leaves]
        return total


def _descend(
    inputs: np.ndarray, node: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    return 2 * node + (
        inputs[np.arange(len(inputs)), features[node]] > thresholds[node]
    )


def _find_best_splits(
    columns: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold with the highest gain for each node of one level."""
    bin_indices = columns + node * N_BINS

    def cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(bins, weights, n_nodes * N_BINS) for bins in bin_indices
        ]
        return (
            np.reshape(histograms, (-1, n_nodes, N_BINS)).swapaxes(0, 1).cumsum(axis=2)
        )

    residual = cumulative_histograms(residuals)
    hessian = cumulative_histograms(hessians)
    gain = residual**2 / (hessian + _LEAF_PENALTY)
    gain += (residual[..., -1:] - residual) ** 2 / (
        hessian[..., -1:] - hessian + _LEAF_PENALTY
    )
    return np.divmod(gain.reshape(n_nodes, -1).argmax(axis=1), N_BINS)
