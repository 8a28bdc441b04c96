"""Rule-based URL filtering, with a logistic regression fallback when no rule matches.

Features, gradients and predictions all use built-in DataFrame functions, so executors run no Python.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    array_union,
    coalesce,
    col,
    concat,
    exp,
    explode,
    get,
    greatest,
    lit,
    log1p,
    nvl,
    pmod,
    regexp_extract,
    sequence,
    size,
    split,
    sqrt,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import FloatType

from trialstar.llm.positions import array_literal
from trialstar.operators.checkpoints import measure

ALLOW, BLOCK = "allow", "block"
GRAM_LENGTHS = (3, 4, 5)
N_FEATURES = 2**14
MAX_EXAMPLES = 5000

_MAX_STEPS = 200
_GRADIENT_TOLERANCE = 1e-3
_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model with one weight per hashed feature and the intercept at index 0."""

    weights: tuple[float, ...]

    def block_probability(self) -> Column:
        """Predict the probability that a URL should be blocked, from its ``host`` and ``path``."""
        return _sigmoid(_margin(_features(len(self.weights)), self.weights))


def with_url_parts(pages: DataFrame) -> DataFrame:
    """Parse ``url`` into ``host`` (with ASCII letters lowercased) and ``path`` columns.

    The host follows the first ``://``, and both end at a ``?`` or ``#``. Both are empty if the URL
    is null or has no ``://``.
    """

    def parse(group: int) -> Column:
        return nvl(regexp_extract("url", "://([^/?#]*)([^?#]*)", group), lit(""))

    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    return pages.withColumns(
        {"host": translate(parse(1), upper, upper.lower()), "path": parse(2)}
    )


def apply_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` and its ``verdict`` (null if no match).

    Args:
        rules: Maps each rule to ``allow`` or ``block``. A rule like ``example.com/en/`` matches
            that host and its subdomains when the path starts with ``/en/``. Ties in length go to
            the longer host. Rules are inlined into the query plan, so keep the list short.
    """
    if not all(
        "/" in rule and verdict in (ALLOW, BLOCK) for rule, verdict in rules.items()
    ):
        raise ValueError(
            "a rule is a host and a path, and its verdict is allow or block"
        )
    matches, verdicts = [], []
    for rule in sorted(
        rules, key=lambda rule: (len(rule), rule.index("/")), reverse=True
    ):
        host, _, path = rule.partition("/")
        host_matches = concat(lit("."), "host").endswith(f".{host}")
        matches.append(when(host_matches & col("path").startswith(f"/{path}"), rule))
        verdicts.append(when(col("rule") == rule, rules[rule]))
    null_string = lit(None).cast("string")
    with_rule = with_url_parts(pages).withColumn(
        "rule", coalesce(*matches, null_string)
    )
    return with_rule.withColumn("verdict", coalesce(*verdicts, null_string))


def fit_url_model(
    labelled: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_features: int = N_FEATURES,
    penalty: float = 1e-3,
) -> UrlModel:
    """Fit a ridge logistic regression on hashed character n-grams of host and path.

    Each iteration computes the gradient in one aggregation. Rows with a verdict other than
    ``allow`` or ``block`` are ignored, and duplicates count once. With no examples, all weights
    are zero.

    Args:
        labelled: DataFrame with ``url`` and ``verdict``, from reviews or from :func:`apply_rules`.
        max_examples: Maximum number of training examples, sampled by hash.
    """
    columns = ["host", "path", "verdict"]
    valid = (
        with_url_parts(labelled)
        .where(col("verdict").isin(ALLOW, BLOCK))
        .select(columns)
    )
    sample = valid.distinct().orderBy(xxhash64(*columns), *columns).limit(max_examples)
    label = (col("verdict") == BLOCK).cast("int").alias("label")
    examples = measure(sample.select(_features(n_features).alias("features"), label))

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss = penalty * weights @ weights / 2
        gradient = penalty * weights
        for feature, feature_grad, feature_loss in _gradients(
            examples.frame, weights
        ).collect():
            gradient[feature] += feature_grad / examples.n_rows
            loss += feature_loss / examples.n_rows
        return loss, gradient

    return UrlModel(
        tuple(_minimise_lbfgs(loss_and_gradient, np.zeros(n_features)).tolist())
    )


def classify_urls(
    pages: DataFrame, rules: Mapping[str, str], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Classify each ``url`` by its matching rule, falling back to the model at ``threshold``.

    Requires no shuffle. Duplicate rows get the same verdict, and a null or malformed URL is treated
    as an empty host and path.

    Returns:
        Every row with ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``, which
        replace columns of the same name.
    """
    scored = apply_rules(pages, rules).withColumn(
        "block_probability", model.block_probability()
    )
    prediction = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", coalesce("verdict", prediction))


def _features(n_features: int) -> Column:
    """Hash the n-grams of ``host`` and ``path`` into distinct feature indices starting at 1."""

    def hash_ngrams(part: str, n: int, chars: Column) -> Column:
        def hash_ngram_at(start: Column) -> Column:
            hashed = xxhash64(lit(part), F.slice(chars, start, n))
            return (1 + pmod(hashed, n_features - 1)).cast("int")

        last_start = greatest(size(chars) - n + 1, lit(1))
        return transform(sequence(lit(1), last_start), hash_ngram_at)

    def extract_features(part: str) -> Column:
        # Slicing an array of characters takes constant time, unlike slicing a long UTF-8 string.
        chars = split(concat(lit("^"), part, lit("$")), "")
        return _evaluate_once(
            chars, lambda x: concat(*(hash_ngrams(part, n, x) for n in GRAM_LENGTHS))
        )

    return array_union(extract_features("host"), extract_features("path"))


def _margin(features: Column, weights: np.ndarray | tuple[float, ...]) -> Column:
    """Return the intercept plus the dot product of the weights and the unit-norm feature vector."""
    rounded = np.round(weights, 6).tolist()
    weights_col = array_literal(rounded, FloatType())

    def compute_margin(indices: Column) -> Column:
        total = aggregate(indices, lit(0.0), lambda acc, i: acc + get(weights_col, i))
        return rounded[0] + total / sqrt(size(indices))

    return _evaluate_once(features, compute_margin)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def _gradients(examples: DataFrame, weights: np.ndarray) -> DataFrame:
    """Sum the log-loss gradient per feature. The intercept row also holds the total loss."""
    margin = col("margin")
    label = col("label")
    is_intercept = col("feature") == 0
    loss = greatest(margin, lit(0)) + log1p(exp(-F.abs(margin))) - label * margin
    residuals = examples.withColumn("margin", _margin(col("features"), weights)).select(
        array_prepend("features", 0).alias("features"),
        (1 / sqrt(size("features"))).alias("value"),
        (_sigmoid(margin) - label).alias("error"),
        loss.alias("loss"),
    )
    return (
        residuals.withColumn("feature", explode("features"))
        .groupBy("feature")
        .agg(
            F.sum(col("error") * when(is_intercept, 1).otherwise(col("value"))),
            F.sum(when(is_intercept, col("loss")).otherwise(0)),
        )
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function using L-BFGS with step halving."""
    value, gradient = objective(point)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    step = -gradient
    for _ in range(_MAX_STEPS):
        if np.linalg.norm(gradient) < _GRADIENT_TOLERANCE:
            return point
        new_value, new_gradient = objective(point + step)
        if new_value >= value:
            step = step / 2
            continue
        history = [*history, (step, new_gradient - gradient)][-_LBFGS_HISTORY_SIZE:]
        point = point + step
        value = new_value
        gradient = new_gradient
        s, y = history[-1]
        step = -_inverse_hessian_product(history, gradient, s @ y / (y @ y))
    raise ArithmeticError(
        f"the fit did not converge in {_MAX_STEPS} steps; raise the penalty"
    )


def _inverse_hessian_product(
    history: list[tuple[np.ndarray, np.ndarray]], vector: np.ndarray, scale: float
) -> np.ndarray:
    """Multiply ``vector`` by the L-BFGS approximation of the inverse Hessian.

    ``history`` holds ``(s, y)`` pairs, where ``s`` is a step and ``y`` is the change in gradient.
    """
    if not history:
        return scale * vector
    s, y = history[-1]
    alpha = s @ vector / (s @ y)
    product = _inverse_hessian_product(history[:-1], vector - alpha * y, scale)
    return product + (alpha - y @ product / (s @ y)) * s
