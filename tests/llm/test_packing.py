"""Test sequence packing against a reference best-fit loop and verify that token IDs round-trip."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_text,
    table,
    add_conflicting_columns,
)
from trialstar.llm import tokens
from trialstar.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_pieces,
    pack_wide_pieces,
)
from trialstar.llm.recipe import TOKENIZER
from trialstar.llm.tokens import tokenize_into_chunks, tokenizer_path

TOKENIZER_EDGE_CASES = [
    "it's 's é ́e ΟΔΟΣ İ",
    "a<|endoftext|>b <|endoftext|>",
    "a\x1cb   c\x85d 12",
]


def reference_best_fit(lengths, capacity):
    """Return sorted best-fit-decreasing sequence lengths, which are independent of tie-breaking."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        candidates = [used for used in sequence_lengths if used + length <= capacity]
        if candidates:
            sequence_lengths[sequence_lengths.index(max(candidates))] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 16), st.integers(1, 25)),
    st.sampled_from([16, 17, 31]),
)
def test_histogram_packing_matches_reference_best_fit(counts, capacity):
    sequence_lengths = Counter()
    for step in best_fit_decreasing(counts, capacity):
        for sequence in range(
            step.first_sequence, step.first_sequence + step.n_sequences
        ):
            assert sequence_lengths[sequence] == step.offset
            sequence_lengths[sequence] += step.n_each * step.length
    assert sorted(sequence_lengths) == [*range(len(sequence_lengths))]
    assert sorted(sequence_lengths.values()) == reference_best_fit(
        Counter(counts).elements(), capacity
    )


def test_packing_plan_stays_small_for_trillions_of_chunks():
    counts = dict(
        enumerate(np.random.default_rng(0).integers(1, 10**9, 4096).tolist(), 1)
    )
    plan = list(best_fit_decreasing(counts, 4096))
    assert sum(step.n_sequences * step.n_each for step in plan) == sum(counts.values())
    assert len(plan) < 10 * 4096


@pytest.mark.parametrize(
    ("name", "pack"),
    [(TOKENIZER, pack_wide_pieces), ("byte_bpe_50k.json", pack_pieces)],
)
def test_token_ids_round_trip_through_packed_sequences(spark_at_scale, name, pack):
    texts = [
        *EDGE_CASE_TEXTS,
        *TOKENIZER_EDGE_CASES,
        "a " * 63,
        "a " * 64,
        generate_text(0, 20_000),
    ]
    rows = [
        *enumerate(texts + [generate_text(n, n) for n in range(40)]),
        (None, "no id"),
        *[(3, "One")] * 30,
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = [
        (doc_id, chunk_index, 64 * chunk_index, ids)
        for doc_id, text in rows
        for chunk_index, ids in enumerate(
            itertools.batched(
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], 64
            )
        )
    ]

    docs = add_conflicting_columns(
        table(spark_at_scale, TEXT_SCHEMA, rows), "piece ids offset position place"
    )
    packed = pack(tokenize_into_chunks(docs, tokenizer_path(name), 1, 64), 64)
    sequences = {
        s.sequence_id: np.frombuffer(s.ids, "<u4").tolist()
        for s in assemble_sequences(packed).collect()
    }
    actual = [
        (
            p.doc_id,
            p.piece,
            p.start,
            tuple(sequences[p.sequence_id][p.offset : p.offset + p.length]),
        )
        for p in packed.collect()
    ]
    assert_same_rows(actual, expected)
    assert sorted(map(len, sequences.values())) == reference_best_fit(
        [len(row[3]) for row in expected], 64
    )


@pytest.mark.parametrize("remembered_bytes", [0, 2000, 10**6])
def test_word_caching_and_eviction_do_not_change_token_ids(
    monkeypatch, remembered_bytes
):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", remembered_bytes)
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    encoder = tokens._Encoder(tokenizer.to_str())
    assert encoder.goes_by_word
    fragments = [
        *" \n\t.,!'sJÉßİΣ7×\u030c\u00a0",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "Word",
        "word ",
    ]
    fuzz_texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 30))
        for seed in range(3000)
    ]
    for texts in (
        [""],
        *([generate_text(seed, 200)] for seed in range(6)),
        TOKENIZER_EDGE_CASES,
        fuzz_texts,
    ):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("lengths", [[], [None], [None, 0, 9, 8]])
def test_chunks_with_invalid_lengths_get_null_sequence_and_offset(spark, lengths):
    packed = pack_pieces(table(spark, "length long", zip(lengths)), 8)
    assert_same_rows(
        packed, [(n, 0, 0) if n == 8 else (n, None, None) for n in lengths]
    )


def test_empty_input_produces_no_chunks(spark):
    assert (
        tokenize_into_chunks(
            table(spark, TEXT_SCHEMA, []), tokenizer_path(TOKENIZER), 1, 8
        ).collect()
        == []
    )
