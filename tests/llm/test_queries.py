"""Tests for the LLM queries on sample tables and the corpus pipeline on synthetic data."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.llm.test_pii import reference_spans
from tests.llm.test_simhash import reference_fingerprint
from tests.llm.test_toxicity import LABEL_SCHEMA, generate_synthetic_text
from trialstar.llm import queries, recipe
from trialstar.llm.pii_candidates import KINDS
from trialstar.llm.tokens import tokenizer_path
from trialstar.operators.checkpoints import staged
from trialstar.sources.tables import table_path

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def read_column_by_id(data_dir, name, column):
    arrow_table = pq.read_table(table_path(data_dir, name))
    return dict(
        zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist(), strict=True)
    )


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_by_id(sample_dir, "documents", "text")


def test_language_model_holds_out_ten_percent_of_documents(spark, sample_dir, texts):
    scores_pdf = queries.context_tree_scores(spark, sample_dir).toPandas()
    assert sorted(scores_pdf.doc_id) == sorted(texts)
    assert [*scores_pdf.held_out] == [
        zlib.crc32(b"%d" % i) % 10 == 0 for i in scores_pdf.doc_id
    ]
    assert set(scores_pdf.train_tokens) == {
        scores_pdf.n_tokens[~scores_pdf.held_out].sum()
    }
    assert scores_pdf.bits_per_byte[scores_pdf.held_out].median() < 3


def test_pii_counts_and_digest_match_reference_patterns(spark, sample_dir, texts):
    actual = queries.personal_data_spans(spark, sample_dir).collect()
    assert len(actual) == len(texts)
    for doc_id, *counts, digest, spans in actual:
        expected_spans = [
            ":".join(map(str, span)) for span in reference_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans) for kind in KINDS
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert set(expected_spans) <= set(spans.split(","))


def test_graph_search_recall_is_at_least_90_percent(spark, sample_dir):
    vectors = read_column_by_id(sample_dir, "embeddings", "embedding")
    ids = np.array([*vectors])
    points = np.array([*vectors.values()])
    expected = {
        (query_id, vec_id)
        for query_id in ids[ids % 100 == 0]
        for vec_id in ids[
            np.argsort(np.linalg.norm(points - vectors[query_id], axis=1))[1:11]
        ]
    }
    actual = (
        queries.graph_neighbours(spark, sample_dir)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.9 * len(
        expected
    )


def test_exact_search_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(sample_dir, "embeddings")).create_view(
            "embeddings"
        )
        expected = connection.sql(queries.EXACT_TOP_PRODUCTS_SQL).fetchall()
    assert_same_rows(queries.exact_top_products(spark, sample_dir), expected)


def test_shards_list_every_document_with_size_and_checksum(spark, sample_dir, texts):
    expected = [
        (i, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for i, text in texts.items()
    ]
    assert_same_rows(
        (row[:3] for row in queries.hilbert_shards(spark, sample_dir).collect()),
        expected,
    )


def test_source_mix_approximately_preserves_total_word_count(spark, sample_dir):
    mix_pdf = queries.source_mix(spark, sample_dir).toPandas()
    assert mix_pdf.taken.sum() == pytest.approx(mix_pdf["size"].sum(), rel=0.02)
    assert (mix_pdf.taken <= 3 * mix_pdf["size"]).all()


def test_fingerprints_are_sixteen_hex_digits(spark, sample_dir, texts):
    expected = [
        (i, f"{reference_fingerprint(text) % 2**64:016x}") for i, text in texts.items()
    ]
    assert_same_rows(
        queries.simhash_groups(spark, sample_dir).drop("component_id"), expected
    )


def test_url_model_agrees_with_labelling_rules(spark, sample_dir):
    verdicts_pdf = queries.url_verdicts(spark, sample_dir).toPandas()
    assert verdicts_pdf.rule.isna().any() and set(verdicts_pdf.verdict) == {
        "allow",
        "block",
    }
    assert (
        (verdicts_pdf.block_probability > 0.5) == (verdicts_pdf.verdict == "block")
    ).mean() > 0.9


def test_packed_piece_checksums_match_token_ids(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(recipe.TOKENIZER))
    encodings = tokenizer.encode_batch([*texts.values()], add_special_tokens=False)
    token_ids_by_doc = {
        i: np.array([*encoding.ids, 1], "<u4")
        for i, encoding in zip(texts, encodings, strict=True)
    }
    pieces_df = queries.packed_pieces(spark, sample_dir)
    assert_same_rows(
        pieces_df.select("doc_id", "start", "ids_crc32"),
        [
            (doc_id, offset, zlib.crc32(token_ids[offset : offset + 4096]))
            for doc_id, token_ids in token_ids_by_doc.items()
            for offset in range(0, len(token_ids), 4096)
        ],
    )
    assert (
        pieces_df.select("sequence_id").distinct().count()
        <= sum(map(len, token_ids_by_doc.values())) / 4096 + 2
    )


def test_toxicity_model_predicts_held_out_labels(spark, sample_dir):
    scores_pdf = queries.toxicity_scores(spark, sample_dir).drop("evidence").toPandas()
    scores_pdf["toxic"] = scores_pdf.doc_id.map(
        read_column_by_id(sample_dir, "labels", "toxic")
    )
    positive_rate_by_label = (
        scores_pdf[scores_pdf.held_out].groupby("toxic").predicted.mean()
    )
    assert positive_rate_by_label[0] < 0.03 and positive_rate_by_label[1] > 0.6


def test_each_pipeline_stage_changes_only_targeted_rows(spark, tmp_path):
    labels_df = table(spark, LABEL_SCHEMA, [(i, int(i % 7 == 0)) for i in range(300)])
    labels_df.write.parquet(table_path(str(tmp_path), "labels"))
    original = generate_text(1000, 100_000)
    injected_cases = [
        (400, original),
        (401, f"{original} again"),
        (402, "write to jo@example.org"),
        (None, "no id"),
    ]
    texts = [
        *((i, generate_synthetic_text(i)) for i in range(350)),
        *injected_cases * 2,
        *enumerate(EDGE_CASE_TEXTS, 500),
    ]
    rows = [
        (i, text, None, ["web", "books", None][(i or 0) % 3], text and len(text) or 0)
        for i, text in texts
    ]

    docs_df = table(spark, DOCUMENT_SCHEMA, rows)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = staged(
            stage(
                spark,
                add_conflicting_columns(docs_df, "score size copies length row"),
                str(tmp_path),
            )
        )
        stage_outputs.append(docs_df.collect())
    non_toxic, deduplicated, redacted, mixed, packed = stage_outputs

    assert_same_rows(non_toxic, [row for row in rows if row[0] not in range(0, 350, 7)])
    assert_same_rows(
        deduplicated, {row for row in non_toxic if row.doc_id not in (401, 501, 502)}
    )
    assert set(redacted) - set(deduplicated) == {
        (402, "write to [EMAIL]", None, "web", 16)
    }
    assert len(redacted) == len(deduplicated)
    assert set(mixed) < set(redacted) and 1 < max(Counter(mixed).values()) <= 3
    assert Counter(p.doc_id for p in packed if p.piece == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name, schema in (("documents", DOCUMENT_SCHEMA), ("labels", LABEL_SCHEMA)):
        table(spark, schema, []).write.parquet(table_path(str(tmp_path), name))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
