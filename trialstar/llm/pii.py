"""Detect and redact PII, using boosted trees to select among overlapping candidate spans."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, inline_outer, isnotnull, xxhash64

from trialstar.llm.batches import map_texts, share
from trialstar.llm.boosting import N_BINS, BoostedTrees
from trialstar.llm.calibration import Calibration
from trialstar.llm.pii_candidates import (
    KINDS,
    Span,
    find_candidate_spans,
    extract_span_features,
    find_strict_spans,
)

MAX_CANDIDATES = 50_000

# Cost of a false negative relative to a false positive, for each PII kind.
FALSE_NEGATIVE_COSTS = {"email": 2.0, "ip": 1.0, "card": 3.0, "phone": 1.0}

_CALIBRATION_MODULUS = 4
_SCORING_BATCH_SIZE = 20_000
_SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]


@dataclass(frozen=True)
class Detector:
    """A calibrated boosted-tree span classifier with a probability threshold per PII kind."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: Mapping[str, float]

    def spans(self, texts: list[str]) -> list[dict[Span, float | None]]:
        """Return a span-to-probability mapping for each text. Strict matches map to ``None``."""
        likely: list[dict[Span, float]] = [{} for _ in texts]
        candidates = (
            (row, span)
            for row, text in enumerate(texts)
            for span in find_candidate_spans(text)
        )
        while batch := list(islice(candidates, _SCORING_BATCH_SIZE)):
            inputs = _bin_features(
                [extract_span_features(texts[row], span) for row, span in batch]
            )
            probabilities = self.calibration(self.trees.margins(inputs)).tolist()
            for (row, span), probability in zip(batch, probabilities, strict=True):
                if probability >= self.thresholds[span.kind]:
                    likely[row][span] = probability
        return list(map(_select_spans, texts, likely))


def fit_detector(
    labelled_df: DataFrame,
    false_negative_costs: Mapping[str, float] = FALSE_NEGATIVE_COSTS,
    max_candidates: int = MAX_CANDIDATES,
) -> Detector:
    """Train a detector to predict whether a candidate exactly matches a labelled span.

    A quarter of the texts are held out for calibration. Each threshold is the probability above
    which leaving a candidate has a higher expected cost than redacting it.

    Args:
        labelled_df: Rows with ``text`` and ``spans``, an array of ``kind``, ``start`` and ``end``
            structs. A null array is treated as empty.
        max_candidates: Maximum number of training candidates, sampled by hash.

    Raises:
        ValueError: If the texts contain no candidates.
    """
    candidates = map_texts(
        _extract_candidate_features, _span_array_type("features array<int>")
    )
    is_match = expr(
        "exists(spans, s -> (s.kind, s.start, s.end) = (kind, start, end)) <=> true"
    )
    sample = (
        labelled_df.select(
            xxhash64("text").alias("text_hash"), "spans", inline_outer(candidates)
        )
        .where(isnotnull("kind"))
        .orderBy(xxhash64("text_hash", "kind", "start", "end"))
        .limit(max_candidates)
        .select("features", is_match, col("text_hash") % _CALIBRATION_MODULUS == 0)
        .toArrow()
    )
    if not len(sample):
        raise ValueError("the labelled texts hold no candidate to learn from")
    features, labels, is_held_out = (column.to_numpy() for column in sample.columns)
    inputs = _bin_features(list(features))
    trees = BoostedTrees.fit(inputs[~is_held_out], labels[~is_held_out])
    calibration = Calibration.fit(
        trees.margins(inputs[is_held_out]), labels[is_held_out]
    )
    return Detector(
        trees,
        calibration,
        {kind: 1 / (1 + false_negative_costs[kind]) for kind in KINDS},
    )


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Add or replace a ``spans`` column with the PII detected in each row's full ``text``.

    Each span has ``kind``, ``start`` and ``end`` (code point offsets), and ``probability``. Spans
    are sorted by kind (email, ip, card, phone), then start. Strict matches are always included,
    with a null probability. The detector adds spans they do not fully cover, resolving overlapping
    candidates by highest probability, then earliest start, then greatest length. Null or empty
    texts have no spans, and duplicate rows get identical results.
    """
    shared_detector = share(docs.sparkSession, detector)

    def detect_batch(texts: pa.Array) -> pa.Array:
        rows = [
            [
                (*span, spans[span])
                for span in sorted(spans, key=lambda s: (KINDS.index(s.kind), s))
            ]
            for spans in shared_detector.value.spans(texts.to_pylist())
        ]
        return pa.array(
            rows, pa.list_(pa.struct([*_SPAN_FIELDS, ("probability", pa.float64())]))
        )

    return docs.withColumn(
        "spans", map_texts(detect_batch, _span_array_type("probability double"))
    )


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace PII in ``text`` with placeholders like ``[EMAIL]``; see :func:`find_personal_data`.

    Overlapping spans are merged into one placeholder. Redaction repeats until no strict matches
    remain, including any exposed by redacting an adjacent span. Null texts and all other columns
    are unchanged.
    """
    shared_detector = share(docs.sparkSession, detector)

    def redact_batch(batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        detections = zip(texts, shared_detector.value.spans(texts), strict=True)
        return pa.array(
            [
                _redact_spans(text, spans) if spans else None
                for text, spans in detections
            ],
            pa.string(),
        )

    return docs.withColumn("text", coalesce(map_texts(redact_batch, "string"), "text"))


def _span_array_type(extra_field: str) -> str:
    return f"array<struct<kind string, start int, end int, {extra_field}>>"


def _extract_candidate_features(texts: pa.Array) -> pa.Array:
    rows = [
        [
            (*span, extract_span_features(text, span))
            for span in find_candidate_spans(text)
        ]
        for text in texts.to_pylist()
    ]
    return pa.array(
        rows, pa.list_(pa.struct([*_SPAN_FIELDS, ("features", pa.list_(pa.int32()))]))
    )


def _bin_features(features: list) -> np.ndarray:
    return np.minimum(features, N_BINS - 1).astype(np.uint8)


def _select_spans(text: str, likely: dict[Span, float]) -> dict[Span, float | None]:
    spans: dict[Span, float | None] = dict.fromkeys(find_strict_spans(text))
    if likely:
        is_strict, is_covered = np.zeros((2, len(text)), bool)
        for span in spans:
            is_strict[span.start : span.end] = True
        for span in sorted(
            likely, key=lambda span: (-likely[span], span.start, -span.end)
        ):
            span_slice = slice(span.start, span.end)
            if not is_covered[span_slice].any():
                is_covered[span_slice] = True
                if not is_strict[span_slice].all():
                    spans[span] = likely[span]
    return spans


def _redact_spans(text: str, spans: Iterable[Span]) -> str:
    while spans := sorted(spans, key=lambda span: (span.start, -span.end)):
        parts, cursor = [], 0
        for span in spans:
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        text = "".join(parts) + text[cursor:]
        spans = find_strict_spans(text)
    return text
