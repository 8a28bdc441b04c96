"""Text scoring with context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

A byte is encoded as eight binary decisions. Each of the 255 possible decisions has a context tree
that branches on the preceding bytes, most recent first. Every node averages its own
Krichevsky-Trofimov estimate with the product of its children's probabilities, which gives a
mixture over all depths.

The estimates depend only on counts, not on order, so training is a single aggregation of n-grams:
a byte plus the ``depth`` bytes before it. An n-gram is packed into an integer with that byte most
significant and the oldest byte least significant. A node key has the decision in place of the
byte, so shifting right by eight bits gives its parent.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10, shiftright, zeroifnull

from trialstar.functions.aggregates import sums
from trialstar.llm.batches import (
    offsets_and_bytes,
    share,
    split_words,
    rebatch_by_group,
)
from trialstar.llm.key_sums import FREQUENT_BYTES, KeyValues, count_keys, sum_over_keys
from trialstar.operators.checkpoints import staged, staging

# Subtrees rooted at this depth are weighted on executors; the levels above have under 2**16 nodes.
SUBTREE_DEPTH = 2
# At this depth a subtree has at most 2**24 n-grams, regardless of corpus size or skew.
MAX_DEPTH = 4
WORD_SMOOTHING = 0.1

# This byte never occurs in UTF-8. It marks the end of a text and pads the initial context.
_BOUNDARY = b"\xff"
_GRAMS_AT_ONCE = 2**21
_TABULATED_COUNTS = 256
_ROOT_SCHEMA = "parent long, zeros double, ones double, log_weighted double"
_SCORE_SCHEMA = "key long, n_all long, score double"


def score_texts(
    docs: DataFrame,
    is_training: Column,
    depth: int = MAX_DEPTH,
    frequent_bytes: int = FREQUENT_BYTES,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score the full ``text`` of every row.

    The model is not updated during scoring, so identical texts get the same score. A null text is
    treated as empty, so only its end marker is scored. Duplicate rows are kept in both training
    and output, and a null ``is_training`` is false. With no training rows, each byte costs 8 bits.

    Args:
        depth: Maximum context length in bytes.
        frequent_bytes: Broadcast size limit for each model. It affects the plan, not the result.

    Returns:
        Every row without ``text``, with these columns added or replaced: ``score``, the log10
        probability of the text and its end marker; ``bits_per_byte``, the equivalent code length;
        ``n_bytes``, including the end marker; and the word-frequency baseline columns
        ``base_score``, ``n_tokens``, ``n_known`` and ``train_tokens``.
    """
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {SUBTREE_DEPTH} to {MAX_DEPTH}")
    word_model, train_tokens = _fit_word_model(docs, is_training)
    ngram_model = _fit_ngram_model(docs, is_training, depth)
    scored = sum_over_keys(docs, ngram_model, word_model, frequent_bytes=frequent_bytes)
    counts = {
        name: col(name).cast("long") for name in ("n_bytes", "n_tokens", "n_known")
    }
    return scored.withColumns(
        {
            **counts,
            "bits_per_byte": -col("score") * math.log2(10) / col("n_bytes"),
            "train_tokens": lit(train_tokens).cast("long"),
        }
    )


def _fit_word_model(docs: DataFrame, is_training: Column) -> tuple[KeyValues, int]:
    """Return the smoothed log10 frequency of each token, and the number of training tokens."""
    counts = staged(count_keys(docs, is_training, _tokenize, "string"))
    is_known = col("n_train") > 0
    n_tokens, vocab_size = counts.agg(
        zeroifnull(F.sum("n_train")), count_if(is_known)
    ).first()
    smoothed_total = n_tokens + WORD_SMOOTHING * (vocab_size + 1)
    values = {
        "base_score": log10((col("n_train") + WORD_SMOOTHING) / smoothed_total),
        "n_tokens": lit(1.0),
        "n_known": is_known.cast("double"),
    }
    return KeyValues(_tokenize, counts.withColumns(values), tuple(values)), n_tokens


def _tokenize(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Split each text into ASCII-lowercased words, followed by an empty string as end marker."""
    rows, words = split_words(pc.ascii_lower(texts))
    rows = np.concatenate([rows, np.arange(len(texts))])
    tokens = pa.concat_arrays([words.cast(pa.string()), pa.repeat("", len(texts))])
    order = np.argsort(rows, kind="stable")
    yield rows[order], tokens.take(order)


def _fit_ngram_model(docs: DataFrame, is_training: Column, depth: int) -> KeyValues:
    """For each n-gram in ``docs``, compute its last byte's log10 probability given the context."""
    extractor = partial(_extract_ngrams, depth=depth)
    subtree = shiftright("key", 8 * (depth - SUBTREE_DEPTH)) % 256**SUBTREE_DEPTH
    with staging(count_keys(docs, is_training, extractor, "long")) as counts:
        ngrams = counts.withColumn("subtree", subtree).repartition("subtree")
        ngrams = ngrams.sortWithinPartitions("subtree")
        roots = ngrams.mapInArrow(
            partial(_compute_subtree_roots, depth=depth), _ROOT_SCHEMA
        )
        totals = roots.groupBy("parent").agg(*sums("zeros", "ones", "log_weighted"))
        top = share(
            docs.sparkSession, _compute_top_mixture(totals.toArrow().sort_by("parent"))
        )
        scores = ngrams.mapInArrow(
            lambda batches: _score_ngrams(batches, depth, top.value), _SCORE_SCHEMA
        )
        table = staged(scores).withColumn("n_bytes", lit(1.0))
    return KeyValues(extractor, table, ("score", "n_bytes"))


def _extract_ngrams(
    texts: pa.Array, depth: int
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    padded = pc.binary_join_element_wise(
        _BOUNDARY * depth, texts.cast(pa.binary()), _BOUNDARY, b""
    )
    offsets, content = offsets_and_bytes(padded)
    byte_windows = np.ndarray(len(content), "<i8", content + bytes(8), strides=(1,))
    is_ngram = np.ones(len(content), bool)
    is_ngram[offsets[1:, None] - np.arange(1, depth + 1)] = False
    n_chunks = max(1, len(content) // _GRAMS_AT_ONCE)
    step = math.ceil(len(content) / n_chunks)
    for start in range(0, len(content), step):
        rows = np.repeat(
            np.arange(len(texts)), np.diff(offsets.clip(start, start + step))
        )
        ngrams = byte_windows[start : start + step] & (256 ** (depth + 1) - 1)
        mask = is_ngram[start : start + step]
        yield rows[mask], pa.array(ngrams[mask])


class _Level(NamedTuple):
    """Sorted nodes at one depth, with their counts of zeros and ones and log probabilities."""

    nodes: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray


class _Mixture(NamedTuple):
    """Mixes a node's prediction ``p`` with its ancestors: ``own[node, bit] + passed[node] * p``."""

    own: np.ndarray
    passed: np.ndarray

    def of(
        self, nodes: np.ndarray, bits: np.ndarray, predictions: np.ndarray
    ) -> np.ndarray:
        return self.own[nodes, bits] + self.passed[nodes] * predictions


def _compute_subtree_roots(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    for ngrams in rebatch_by_group(batches, "subtree"):
        for level, _, _ in _iter_bit_decisions(ngrams, depth):
            for _ in range(depth - SUBTREE_DEPTH):
                level, _, _ = _compute_parent_level(level)
            yield pa.record_batch(
                [level.nodes >> 8, *level.counts.T, level.log_weighted],
                ["parent", "zeros", "ones", "log_weighted"],
            )


def _compute_top_mixture(totals: pa.Table) -> _Mixture:
    """Compute the mixture of the levels above the subtrees, indexed by subtree root's parent."""
    parents = totals["parent"].to_numpy()
    counts = np.column_stack([totals["zeros"], totals["ones"]])
    # A parent needs only sums over its children, so one aggregated child can represent them all.
    children = _Level(parents << 8, counts, totals["log_weighted"].to_numpy())
    top = _Mixture(np.zeros((256**SUBTREE_DEPTH, 2)), np.zeros(256**SUBTREE_DEPTH))
    top.own[parents], top.passed[parents] = _compute_mixture(children, SUBTREE_DEPTH)
    return top


def _score_ngrams(
    batches: Iterator[pa.RecordBatch], depth: int, top: _Mixture
) -> Iterator[pa.RecordBatch]:
    n_levels = depth - SUBTREE_DEPTH
    for ngrams in rebatch_by_group(batches, "subtree"):
        probability = np.ones(len(ngrams))
        for leaves, leaf, bits in _iter_bit_decisions(ngrams, depth):
            subtree_prob = _compute_mixture(leaves, n_levels).of(
                leaf, bits, _kt_probabilities(leaves.counts)[leaf, bits]
            )
            probability *= top.of(
                leaves.nodes[leaf] >> 8 * (n_levels + 1), bits, subtree_prob
            )
        scored = ngrams.select(["key", "n_all"]).append_column(
            "score", [np.log10(probability)]
        )
        yield from scored.to_batches()


def _iter_bit_decisions(
    ngrams: pa.Table, depth: int
) -> Iterator[tuple[_Level, np.ndarray, np.ndarray]]:
    """Yield the leaves and each n-gram's leaf index and bit, for all eight decisions of a byte."""
    keys = ngrams["key"].to_numpy()
    n_train = ngrams["n_train"].to_numpy()
    byte, context = np.divmod(keys, 256**depth)
    for bit_index in range(7, -1, -1):
        decision = (256 | byte) >> (bit_index + 1)
        bits = (byte >> bit_index) & 1
        nodes, leaf = np.unique(decision * 256**depth + context, return_inverse=True)
        counts = np.bincount(2 * leaf + bits, n_train, 2 * len(nodes)).reshape(-1, 2)
        yield _Level(nodes, counts, _kt_log_probability(counts)), leaf, bits


def _compute_parent_level(level: _Level) -> tuple[_Level, np.ndarray, np.ndarray]:
    """Return the parent level, each node's parent index, and each parent's KT estimate weight."""
    is_first_child = np.diff(level.nodes >> 8, prepend=-1) != 0
    group_starts = np.flatnonzero(is_first_child)
    counts = np.add.reduceat(level.counts, group_starts)
    log_kt = _kt_log_probability(counts)
    log_total = np.logaddexp(log_kt, np.add.reduceat(level.log_weighted, group_starts))
    parent_level = _Level(
        level.nodes[group_starts] >> 8, counts, log_total - math.log(2)
    )
    return parent_level, np.cumsum(is_first_child) - 1, np.exp(log_kt - log_total)


def _compute_mixture(level: _Level, n_levels: int) -> _Mixture:
    """Compute the mixture over the nearest ``n_levels`` ancestors of each node in ``level``."""
    if not n_levels:
        return _Mixture(np.zeros_like(level.counts), np.ones(len(level.nodes)))
    parent_level, parent, weight = _compute_parent_level(level)
    offset, scale = _compute_mixture(parent_level, n_levels - 1)
    offset += (scale * weight)[:, None] * _kt_probabilities(parent_level.counts)
    return _Mixture(offset[parent], (scale * (1 - weight))[parent])


def _kt_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov probabilities of the next bit being 0 and being 1."""
    return (counts + 0.5) / (counts[:, :1] + counts[:, 1:] + 1)


def _kt_log_probability(counts: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given bit counts."""
    zeros, ones = counts.T
    log_numerator = (
        _log_gamma(zeros, 0.5) + _log_gamma(ones, 0.5) - 2 * math.lgamma(0.5)
    )
    return log_numerator - _log_gamma(zeros + ones, 1.0)


def _log_gamma(counts: np.ndarray, shift: float) -> np.ndarray:
    """Compute ``lgamma(counts + shift)`` by table lookup, or Stirling's series for large counts."""
    table = np.array([math.lgamma(n + shift) for n in range(_TABULATED_COUNTS)])
    result = table.take(counts.astype(np.intp), mode="clip")
    large = np.flatnonzero(counts >= _TABULATED_COUNTS)
    x = counts[large] + shift
    result[large] = (
        (x - 0.5) * np.log(x) - x + math.log(math.tau) / 2 + (1 - x**-2 / 30) / (12 * x)
    )
    return result
