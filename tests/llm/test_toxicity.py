"""Test toxicity k-NN search against brute force, and held-out accuracy, using made-up insults."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_text,
    table,
    add_conflicting_columns,
)
from trialstar.llm.block_max import BlockMaxIndex
from trialstar.llm.toxicity import (
    STEM_LENGTHS,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["grubnik", "Snarlop,", "“drözzel”", "VEXWIT!", "plonkard"]


def generate_synthetic_text(doc_id):
    insults = random.Random(doc_id).sample(INSULTS, 2) if doc_id % 7 == 0 else []
    return " ".join([generate_text(doc_id, 80), *insults])


def reference_terms(text, stem_lengths):
    words = re.findall(r"\w+", text.lower())
    return words + [
        f"{word[:n]}*" for word in words for n in stem_lengths if len(word) >= n
    ]


def test_block_max_index_returns_exact_top_k_and_skips_most_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 3, (6000, 30)) * (rng.random((6000, 30)) < 0.1)
    dense[np.arange(6000), np.arange(6000) // 200] = rng.integers(8, 12, 6000)
    index = BlockMaxIndex(
        *np.nonzero(dense), dense[dense > 0].astype(float), n_terms=31
    )
    n_runs_read, score_runs = [], index._scores
    monkeypatch.setattr(
        index,
        "_scores",
        lambda runs, f: n_runs_read.append(len(runs)) or score_runs(runs, f),
    )
    for _ in range(50):
        terms = np.sort(rng.choice(30, 3, replace=False))
        weights = rng.integers(1, 4, 3).astype(float)
        scores = dense[:, terms] @ weights
        top_k = np.argsort(-scores, kind="stable")[:10]
        assert np.array_equal(index.nearest(terms, weights, 10), [top_k, scores[top_k]])
    assert sum(n_runs_read) < 0.25 * 50 * 3 * 6000 / 64
    assert len(index.nearest(np.array([30]), np.ones(1), 10)[0]) == 0


@pytest.mark.parametrize("stem_lengths", [(), STEM_LENGTHS])
def test_evidence_matches_nearest_neighbours_by_corpus_wide_tf_idf(spark, stem_lengths):
    texts = [generate_synthetic_text(i) for i in range(150)]
    term_counts = [Counter(reference_terms(text, stem_lengths)) for text in texts]
    doc_freq = Counter(term for terms in term_counts for term in terms)

    def compute_normalized_tf_idf(terms):
        weights = {
            t: (1 + math.log(n)) * (1 + math.log(151 / (1 + doc_freq[t])))
            for t, n in terms.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    vocabulary = set().union(*term_counts[:100])
    vectors = [
        compute_normalized_tf_idf({t: n for t, n in terms.items() if t in vocabulary})
        for terms in term_counts
    ]
    docs_df = table(spark, TEXT_SCHEMA, enumerate(texts))
    labels_df = table(spark, LABEL_SCHEMA, [(i, int(i % 7 == 0)) for i in range(100)])
    model = fit_toxicity(
        docs_df, labels_df, n_neighbours=5, min_toxic_share=0, stem_lengths=stem_lengths
    )
    for row in score_toxicity(docs_df, model).collect():
        similarities = [
            sum(w * train_vector.get(t, 0) for t, w in vectors[row.doc_id].items())
            for train_vector in vectors[:100]
        ]
        nearest = np.argsort(similarities)[::-1][:5].tolist()
        assert row.evidence == [
            (i, i % 7 == 0, pytest.approx(similarities[i])) for i in nearest
        ]


def test_held_out_and_edge_case_documents_are_scored_by_text_only(either_spark):
    rows = [(i, generate_synthetic_text(i)) for i in range(700)]
    clean_rows = [row for row in rows if row[0] % 7]
    clean_rows += [(None, text) for text in EDGE_CASE_TEXTS] + [rows[1]] * 300
    toxic_rows = [
        *rows[::7],
        (None, rows[7][1]),
        (800, f"{generate_text(0, 400_000)} grubnik"),
    ]
    label_rows = [(i, int(i % 7 == 0)) for i in range(500)]
    label_rows += [(7, 0), (8, None), (9, 5), (None, 1), (9999, 1)]
    docs_df = add_conflicting_columns(
        table(either_spark, TEXT_SCHEMA, clean_rows + toxic_rows),
        "score evidence toxic fold",
    )
    model = fit_toxicity(
        docs_df, table(either_spark, LABEL_SCHEMA, label_rows), max_examples=450
    )
    assert len(model.doc_ids) == 450

    scores = [
        row.score for row in score_toxicity(docs_df, model).select("score").collect()
    ]
    assert 0 < max(scores[: len(clean_rows)]) < 0.05
    assert 0.5 < min(scores[len(clean_rows) :]) <= max(scores) < 1
    assert scores[-2] == scores[len(clean_rows) + 1]
    assert_same_rows(
        drop_toxic(docs_df, model, 0.3), [(*row, *["mine"] * 5) for row in clean_rows]
    )


@pytest.mark.parametrize(
    ("stem_lengths", "is_caught"), [((), False), (STEM_LENGTHS, True)]
)
def test_stemming_detects_unseen_insult_variants(spark, stem_lengths, is_caught):
    rows = [
        (i, generate_text(i, 40) + (f" grubnik{i}" if i % 7 == 0 else ""))
        for i in range(300)
    ]
    docs_df = table(spark, TEXT_SCHEMA, rows)
    labels_df = table(spark, LABEL_SCHEMA, [(i, int(i % 7 == 0)) for i in range(200)])
    filtered_df = drop_toxic(
        docs_df, fit_toxicity(docs_df, labels_df, stem_lengths=stem_lengths), 0.3
    )
    assert_same_rows(filtered_df, [row for row in rows if row[0] % 7 or not is_caught])


def test_index_keeps_complete_examples_within_max_postings(spark):
    docs_df = table(spark, TEXT_SCHEMA, [(i, f"a{i} b{i} c{i}") for i in range(20)])
    labels_df = table(spark, LABEL_SCHEMA, [(i, i % 2) for i in range(20)])
    model = fit_toxicity(docs_df, labels_df, min_toxic_share=0, max_postings=17)
    assert (len(model.doc_ids), len(model.vocabulary)) == (5, 15)


@pytest.mark.parametrize("rows", [[], [(1, "grubnik")]])
def test_scores_are_zero_without_labels(spark, rows):
    docs_df = table(spark, TEXT_SCHEMA, rows)
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, table(spark, LABEL_SCHEMA, []))
    )
    assert_same_rows(scored_df, [(*row, 0.0, []) for row in rows])
