"""Test context-tree weighting (CTW) scores against the recursive definition."""

import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_text,
    table,
    add_conflicting_columns,
    tokenize_words,
)
from trialstar.llm import context_tree
from trialstar.llm.context_tree import score_texts

SPLIT_SCHEMA = f"{TEXT_SCHEMA}, trains boolean"


def iter_bit_contexts(text, depth):
    """Yield (bit prefix, byte context, bit) for each bit of the text and its end marker.

    The byte context is ordered most recent first.
    """
    padded = b"\xff" * depth + (text or "").encode() + b"\xff"
    for i in range(depth, len(padded)):
        bits = f"{padded[i]:08b}"
        yield from (
            (bits[:j], padded[i - depth : i][::-1], int(bits[j])) for j in range(8)
        )


def brute_force_scorer(train_texts, depth):
    """Build a reference scorer that returns the log10 probability of a text.

    A bit's probability is the ratio of the root's weighted probability with and without that bit.
    """
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for prefix, context, bit in (
        d for text in train_texts for d in iter_bit_contexts(text, depth)
    ):
        for n in range(depth + 1):
            counts[prefix, context[:n]][bit] += 1
            children[prefix, context[:n]].add(context[: n + 1])

    @cache
    def log_weighted_prob(prefix, node, context=None, bit=None):
        zeros, ones = (
            n + (bit == value) for value, n in enumerate(counts[prefix, node])
        )
        log_kt = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
        )
        log_kt -= math.log(math.pi)
        if len(node) == depth:
            return log_kt
        on_path = {context[: len(node) + 1]} if context else set()
        log_split = sum(
            log_weighted_prob(prefix, child)
            for child in children[prefix, node] - on_path
        )
        log_split += sum(
            log_weighted_prob(prefix, child, context, bit) for child in on_path
        )
        return np.logaddexp(log_kt, log_split) - math.log(2)

    def score(text):
        log_ratios = (
            log_weighted_prob(p, b"", c, b) - log_weighted_prob(p, b"")
            for p, c, b in iter_bit_contexts(text, depth)
        )
        return float(sum(log_ratios)) / math.log(10)

    return score


@pytest.mark.parametrize(("depth", "frequent_bytes"), [(4, 2**20), (3, 600), (2, 0)])
def test_scores_match_reference_regardless_of_broadcast_size(
    spark_at_scale, depth, frequent_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        "ab " * 300,
        *(generate_text(seed, 30) for seed in range(8)),
    ]
    rows = [(i, text, i % 4 != 0) for i, text in enumerate(texts)]
    rows += [rows[7], (None, "one two", True), (7, "Unseen Words", None)]
    train_texts = [text for _, text, is_train in rows if is_train]
    score = brute_force_scorer(train_texts, depth)
    counts = Counter(
        token for text in train_texts for token in [*tokenize_words(text), None]
    )

    def build_expected_row(doc_id, text, is_train):
        tokens = [*tokenize_words(text), None]
        smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
        base_score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        return doc_id, score(text), base_score, len(tokens), n_known, counts.total()

    scored = score_texts(
        table(spark_at_scale, SPLIT_SCHEMA, rows), col("trains"), depth, frequent_bytes
    )
    columns = ["doc_id", "score", "base_score", "n_tokens", "n_known", "train_tokens"]
    assert_same_rows(scored.select(columns), [build_expected_row(*row) for row in rows])


def test_held_out_text_has_lower_cross_entropy_than_noise_and_long_text_is_not_truncated(
    spark,
):
    long_text = generate_text(0, 5000) * 130
    noise = "".join(map(chr, np.random.default_rng(0).integers(33, 127, 2000)))
    rows = [(0, long_text, True), (1, generate_text(1, 300), False), (2, noise, False)]
    docs = add_conflicting_columns(
        table(spark, SPLIT_SCHEMA, rows), "score row key part_0"
    )
    scored = {row.doc_id: row for row in score_texts(docs, col("trains")).collect()}
    assert scored[0].n_bytes == len(long_text.encode()) + 1 > 4_000_000
    assert scored[1].bits_per_byte < 2.5 < 7 < scored[2].bits_per_byte
    assert scored[1].row == scored[1]["odd.name"] == "mine"


def test_ngram_extraction_preserves_context_across_batches(monkeypatch):
    texts = pa.array(["", generate_text(0, 40), "x"])

    def collect_ngrams():
        return np.hstack(
            [
                (rows, keys)
                for rows, keys in context_tree._extract_ngrams(texts, depth=4)
            ]
        )

    single_batch = collect_ngrams()
    monkeypatch.setattr(context_tree, "_GRAMS_AT_ONCE", 7)
    assert np.array_equal(collect_ngrams(), single_batch)


def test_untrained_model_scores_eight_bits_per_byte_and_empty_input_returns_no_rows(
    spark,
):
    untrained = score_texts(table(spark, "text string", [("né",)]), lit(False))
    assert_same_rows(
        untrained.select("n_bytes", "bits_per_byte", "n_known"), [(4, 8.0, 0)]
    )
    assert score_texts(table(spark, TEXT_SCHEMA, []), lit(True)).collect() == []
