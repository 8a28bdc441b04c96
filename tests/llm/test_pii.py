"""Test PII detection and redaction. All addresses and numbers are synthetic."""

import re
import subprocess
import sys
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.cloudpickle import dumps

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_text,
    table,
    add_conflicting_columns,
)
from trialstar.llm.boosting import BoostedTrees
from trialstar.llm.calibration import Calibration, sigmoid
from trialstar.llm.pii import find_personal_data, fit_detector, redact
from trialstar.llm.pii_candidates import KINDS, find_candidate_spans, find_strict_spans
from trialstar.llm.pii_examples import made_up_example, generate_synthetic_examples

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.+-_ ()é٣",
    "a",
    "a@b.c",
    "0",
    "7",
    "255",
    "256",
    "1.2.",
    "+49 30",
    "4111111111111111",
]


def reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_sum = sum(
                int(d) for i, n in enumerate(digits[::-1]) for d in str(n * (1 + i % 2))
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_strict_spans_match_reference_patterns(text):
    assert list(find_strict_spans(text)) == list(reference_spans(text))


@pytest.mark.parametrize("unit", ["a", "1", "1.", "+1", "a@", "a:", " at "])
def test_repetitive_input_is_scanned_in_linear_time(unit):
    text = unit * 100_000 + " @"
    start_time = time.process_time()
    list(find_strict_spans(text)), list(find_candidate_spans(text))
    assert time.process_time() - start_time < 20


def test_trees_learn_feature_interaction_and_calibration_recovers_known_parameters():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 10, (4000, 3))
    labels = (features[:, 0] > 3) ^ (features[:, 1] > 6)
    trees = BoostedTrees.fit(features[:2000], labels[:2000], n_trees=10, depth=2)
    assert np.array_equal(trees.margins(features[2000:]) > 0, labels[2000:])

    scores = rng.normal(size=50_000)
    calibration = Calibration.fit(
        scores, rng.random(len(scores)) < sigmoid(2 * scores - 1)
    )
    assert (calibration.slope, calibration.intercept) == pytest.approx(
        (2, -1), abs=0.06
    )


def test_model_detects_held_out_pii_missed_by_strict_patterns(detector):
    texts, labeled_spans = zip(
        *map(made_up_example, range(10**6, 10**6 + 1500)), strict=True
    )
    ground_truth = {
        (i, span) for i, spans in enumerate(labeled_spans) for span in spans
    }
    detected = {
        (i, s): p
        for i, spans in enumerate(detector.spans(list(texts)))
        for s, p in spans.items()
    }
    model_spans = {span for span, probability in detected.items() if probability}
    assert len(ground_truth & (detected.keys() - model_spans)) < 0.6 * len(ground_truth)
    assert len(ground_truth & detected.keys()) > 0.95 * len(ground_truth)
    assert len(ground_truth & model_spans) > 0.93 * len(model_spans)


@pytest.mark.parametrize(
    ("text", "values"),
    [
        (
            "of +1 (314) 555-0132 4111111111111111 and",
            ["4111111111111111", "+1 (314) 555-0132"],
        ),
        (
            "ring (202) 555-0188 or jo [at] example [dot] org",
            ["jo [at] example [dot] org", "(202) 555-0188"],
        ),
        (
            "from 2001:db8::8a2e:7 with 378282246310005.",
            ["2001:db8::8a2e:7", "378282246310005"],
        ),
        ("phone: 2025550188, order 2025550189", ["2025550188"]),
        (
            "On 2021-03-14 at 12:30:45, Version 2.0 sold 1 234 567 (ISBN 978-3-16-148410-0).",
            [],
        ),
        ("commit 0641917ea4e9feb9cda83477b57ac2654884f485 in 1990-2005", []),
    ],
)
def test_detection_uses_format_and_context(detector, text, values):
    (spans,) = detector.spans([text])
    sorted_spans = sorted(spans, key=lambda span: KINDS.index(span.kind))
    assert [text[span.start : span.end] for span in sorted_spans] == values


def test_edge_case_rows_are_fully_scanned_and_redacted(spark, detector):
    filler = generate_text(0, 400_000)
    cases = [
        *((text, text) for text in EDGE_CASE_TEXTS),
        *[("\U0001d6fd 10.0.0.1 jo@example.org", "\U0001d6fd [IP] [EMAIL]")] * 2,
        (f"{filler} call (202) 555-0188", f"{filler} call [PHONE]"),
        ("jo@10.0.0.1", "[EMAIL]"),
    ]
    docs = add_conflicting_columns(
        table(spark, TEXT_SCHEMA, [(None, text) for text, _ in cases]), "spans kind"
    )
    assert_same_rows(
        redact(docs, detector),
        [(None, expected, *["mine"] * 3) for _, expected in cases],
    )

    spans = [
        [span[:3] for span in row.spans]
        for row in find_personal_data(docs, detector).collect()
    ]
    assert spans[:8] == [[]] * 6 + [[("email", 11, 25), ("ip", 2, 10)]] * 2
    assert spans[8] == [("phone", len(filler) + 6, len(filler) + 20)]


def test_pickled_detector_runs_without_package_installed_on_worker(detector):
    worker_script = "import pickle, sys; assert pickle.load(sys.stdin.buffer).spans(['10.0.0.1'])[0]"
    subprocess.run(
        [sys.executable, "-I", "-c", worker_script], input=dumps(detector), check=True
    )


def test_empty_input_returns_no_rows_and_empty_training_set_raises(spark, detector):
    empty_df = table(spark, TEXT_SCHEMA, [])
    assert (
        find_personal_data(empty_df, detector).collect()
        == redact(empty_df, detector).collect()
        == []
    )
    with pytest.raises(ValueError, match="no candidate"):
        fit_detector(generate_synthetic_examples(spark, 0))
