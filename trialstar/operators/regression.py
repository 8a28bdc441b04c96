"""Logistic regression over a small number of features, for when precise coefficients are needed.

MLlib's optimiser needs about 40 passes over the data for 6 digits of precision. Newton's method
needs about 7 for 12 digits, each a single aggregation whose size depends only on the feature count.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from trialstar.operators.checkpoints import measure
from trialstar.operators.reshape import compute_once

# Convergence is quadratic: after a step this small, the remaining error is about its square.
_STEP_TOLERANCE = 1e-5
_MAX_ITERATIONS = 100

# Column indices of the gradient and the loss in the aggregated matrix; the rest hold the Hessian.
_GRADIENT, _LOSS = -1, -2


def fit_logistic(
    examples: DataFrame,
    n_features: int,
    penalty: float = 1.0,
    prior: Sequence[float] = (),
) -> np.ndarray | None:
    """Minimise the summed log loss plus ``penalty / 2`` times the squared coefficients.

    Args:
        examples: Sparse rows with ascending, 1-based ``indices`` and their ``values``.
            Each row represents ``n`` observations, of which ``positives`` have the label 1.
        prior: An intercept and coefficients to centre the L2 penalty on, instead of zero. They are
            returned if there are no examples, and their influence shrinks as the data grows.

    Returns:
        The intercept followed by the coefficients. Without a prior the intercept is not penalised,
        and the result is None unless both labels occur.
    """
    training = measure(
        examples.selectExpr(
            "array_prepend(indices, 0) AS indices",
            "array_prepend(values, 1D) AS values",
            "n",
            "positives",
        ),
        positives=F.sum("positives"),
        negatives=F.sum(col("n") - col("positives")),
    )
    ridge = np.full(n_features + 1, penalty)
    prior_mean = np.array(prior, float) if prior else np.zeros(n_features + 1)
    weights = prior_mean.copy()
    if not prior:
        if not all(training.figures.values()):
            return None
        ridge[0] = 0.0
        weights[0] = np.log(
            training.figures["positives"] / training.figures["negatives"]
        )
    step, best_loss = np.zeros_like(weights), np.inf
    for _ in range(_MAX_ITERATIONS):
        candidate = weights - step
        loss, gradient, hessian = _derivatives(training.frame, candidate)
        loss += ridge @ (candidate - prior_mean) ** 2 / 2
        if loss > best_loss * (1 + 1e-10):
            step /= 2
            continue
        weights, best_loss = candidate, loss
        step = np.linalg.solve(
            hessian + np.diag(ridge), gradient + ridge * (weights - prior_mean)
        )
        if np.abs(step).max() < _STEP_TOLERANCE:
            return weights - step
    raise RuntimeError(f"the regression did not converge in {_MAX_ITERATIONS} passes")


def _derivatives(
    examples: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the log loss, gradient and Hessian at ``weights`` in a single pass."""
    weights_sql = ", ".join(f"{weight!r}D" for weight in weights.tolist())
    products = f"zip_with(indices, values, (i, x) -> array({weights_sql})[i] * x)"
    margin = f"aggregate({products}, 0D, (sum, product) -> sum + product)"
    scored = compute_once(examples, margin=expr(margin)).selectExpr(
        "indices",
        "values",
        "n / (1 + exp(-margin)) - positives AS slope",
        "n / (2 + 2 * cosh(margin)) AS curvature",
        "n * (greatest(margin, 0) + log1p(exp(-abs(margin)))) - positives * margin AS loss",
    )
    # Each row contributes to the Hessian's lower triangle only for the feature pairs it contains.
    entries = (
        scored.selectExpr("*", "posexplode(indices) AS (a, i)")
        .selectExpr("*", f"explode(sequence(if(a = 0, {_LOSS}, {_GRADIENT}), a)) AS b")
        .selectExpr(
            "i",
            "if(b < 0, b, indices[b]) AS j",
            f"""CASE b WHEN {_LOSS} THEN loss WHEN {_GRADIENT} THEN slope * values[a]
                ELSE curvature * values[a] * values[b] END AS part""",
        )
        .groupBy("i", "j")
        .sum("part")
    )
    n_weights = len(weights)
    totals = np.zeros((n_weights, n_weights + 2))
    for i, j, total in entries.collect():
        totals[i, j] = total
    lower = totals[:, :n_weights]
    return totals[0, _LOSS], totals[:, _GRADIENT], lower + np.tril(lower, -1).T
