"""Platt scaling: calibrate a classifier's raw scores to probabilities (Platt, 1999)."""

from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 50
_RIDGE_PENALTY = 1e-3


def sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


@dataclass(frozen=True)
class Calibration:
    """A logistic curve that maps raw scores to probabilities."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit the curve to the scores of held-out examples.

        Labels are smoothed using the class counts to avoid overconfidence on small or separable
        datasets.
        """
        n_positive = np.count_nonzero(labels)
        targets = np.where(
            labels, 1 - 1 / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
        )
        inputs = np.column_stack([scores, np.ones(len(scores))])
        weights = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            fitted = sigmoid(inputs @ weights)
            hessian = (
                inputs.T * fitted * (1 - fitted)
            ) @ inputs + _RIDGE_PENALTY * np.eye(2)
            weights -= np.linalg.solve(
                hessian, inputs.T @ (fitted - targets) + _RIDGE_PENALTY * weights
            )
        return cls(*weights.tolist())

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)
