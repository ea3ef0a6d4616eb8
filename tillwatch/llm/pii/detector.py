"""PII detection by scoring candidate spans with gradient-boosted trees.

High-recall generators propose overlapping spans, which the trees score on format and context
features. Scores are calibrated per kind on held-out examples, and a threshold derived from the
false-negative cost selects the spans to redact. Strict base detector matches are always redacted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, when, xxhash64

from tillwatch.llm.common.boosting import BoostedTrees, fit_platt_scaling, sigmoid
from tillwatch.llm.common.text import to_string_list
from tillwatch.llm.common.workers import apply_text_udf, ship_package, sanitized_text
from tillwatch.llm.pii.candidates import PREFILTER_PATTERN, find_candidates, features
from tillwatch.llm.pii.patterns import KINDS, Span, find_base_spans

_SPANS_SCHEMA = "array<struct<kind string, start int, end int, probability double, is_base boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "probability": pa.float64(),
            "is_base": pa.bool_(),
        }
    )
)
_PREFILTER_REGEX = regex.compile(PREFILTER_PATTERN)
_CANDIDATES_PER_BATCH = 4096
# Hold out one in this many examples from training to calibrate the scores.
_CALIBRATION_EVERY = 4


def _prefilter_lines(texts: pa.Array) -> Iterator[tuple[int, int, str]]:
    """Yield (text index, character offset, line) for each line that could contain a span."""
    passes_prefilter = pc.match_substring_regex(texts, PREFILTER_PATTERN)
    for text_idx, text in zip(
        pc.indices_nonzero(passes_prefilter).to_pylist(),
        to_string_list(texts.filter(passes_prefilter)),
    ):
        offset = 0
        for line in text.split("\n"):
            if _PREFILTER_REGEX.search(line):
                yield text_idx, offset, line
            offset += len(line) + 1


def _shift_span(span: Span, offset: int) -> Span:
    return Span(span.kind, span.start + offset, span.end + offset)


def _select_spans(base: list[Span], proposed: list[tuple[float, Span]]) -> list[tuple]:
    """Return all base spans, plus proposals selected greedily by descending probability.

    A proposal is skipped if base spans fully cover it or it overlaps an already selected proposal.
    """
    selected = [(*span, 1.0, True) for span in base]
    if proposed:
        uncovered, in_base, in_proposal = 0, 1, 2
        coverage = np.zeros(max(span.end for _, span in proposed), np.uint8)
        for span in base:
            coverage[span.start : span.end] = in_base
        for probability, span in sorted(proposed, key=lambda pair: (-pair[0], pair[1])):
            span_coverage = coverage[span.start : span.end]
            if uncovered in span_coverage and in_proposal not in span_coverage:
                span_coverage[:] = in_proposal
                selected.append((*span, probability, False))
    return sorted(selected, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


@dataclass(frozen=True)
class PiiDetector:
    """A trained PII detector. ``calibration`` holds a Platt scaling slope and intercept per kind."""

    trees: BoostedTrees
    calibration: np.ndarray
    min_probability: float

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        slope, intercept = self.calibration[
            feature_matrix[:, : len(KINDS)].argmax(axis=1)
        ].T
        return sigmoid(slope * self.trees.margins(feature_matrix) + intercept)

    def find(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's spans as (kind, start, end, probability, is_base) tuples."""
        base = [[] for _ in range(len(texts))]
        proposed = [[] for _ in range(len(texts))]
        lines = list(_prefilter_lines(texts))
        for text_idx, offset, line in lines:
            base[text_idx] += (
                _shift_span(span, offset) for span in find_base_spans(line)
            )
        candidates = (
            (text_idx, _shift_span(span, offset), features(line, span))
            for text_idx, offset, line in lines
            for span in find_candidates(line)
        )
        while batch := list(islice(candidates, _CANDIDATES_PER_BATCH)):
            text_indices, spans, feature_rows = zip(*batch)
            probabilities = self.probabilities(np.array(feature_rows, np.float32))
            for i in np.flatnonzero(probabilities >= self.min_probability):
                proposed[text_indices[i]].append((probabilities[i], spans[i]))
        return list(map(_select_spans, base, proposed))

    def spans(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.find(texts), _SPANS_ARROW_TYPE)

    def redacted(self, texts: pa.Array) -> pa.Array:
        def redact_text(text: str, spans: list[tuple]) -> str:
            parts, cursor = [], 0
            for kind, start, end, *_ in spans:
                if start >= cursor:
                    parts += text[cursor:start], f"[{kind.upper()}]"
                cursor = max(cursor, end)
            return "".join(parts) + text[cursor:]

        return pa.array(
            map(redact_text, to_string_list(texts), self.find(texts)), pa.string()
        )


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.struct(
        {"draw": pa.int64(), "features": pa.list_(pa.float32()), "label": pa.bool_()}
    )
    for batch in batches:
        text_hashes = batch["draw"].to_pylist()
        true_spans = [
            {Span(**span) for span in spans or []}
            for spans in batch["spans"].to_pylist()
        ]
        rows = [
            (
                text_hashes[text_idx],
                list(map(float, features(line, span))),
                _shift_span(span, offset) in true_spans[text_idx],
            )
            for text_idx, offset, line in _prefilter_lines(batch["text"])
            for span in find_candidates(line)
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, schema))


def train_detector(
    examples: DataFrame, max_candidates: int = 50_000, false_negative_cost: float = 2.0
) -> PiiDetector:
    """Train a detector on rows of ``text`` annotated with all PII ``spans`` (kind, start, end).

    Executors extract candidate features, and a random sample of at most ``max_candidates`` is
    collected to fit the trees. ``false_negative_cost`` is the cost of a missed span relative to a
    false positive, so spans are redacted at probability 1 / (1 + false_negative_cost) or higher.
    Raises ValueError if there are no candidates to train on.
    """
    ship_package(examples.sparkSession)
    table = (
        examples.select(sanitized_text(), "spans", xxhash64("text").alias("draw"))
        .mapInArrow(
            _label_candidates, "draw long, features array<float>, label boolean"
        )
        .orderBy("draw", "features", "label")
        .limit(max_candidates)
        .toArrow()
    )
    held_out = table["draw"].to_numpy() % _CALIBRATION_EVERY == 0
    if held_out.all():
        raise ValueError("The examples hold too few candidate spans to learn from")
    feature_matrix, labels = (
        np.stack(table["features"].to_numpy()),
        table["label"].to_numpy(),
    )
    trees = BoostedTrees.fit(feature_matrix[~held_out], labels[~held_out])
    feature_matrix, labels = feature_matrix[held_out], labels[held_out]
    margins = trees.margins(feature_matrix)
    calibration = [
        fit_platt_scaling(margins[mask], labels[mask])
        for mask in feature_matrix.T[: len(KINDS)] > 0
    ]
    return PiiDetector(trees, np.array(calibration), 1 / (1 + false_negative_cost))


def find_personal_data(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, with spans ordered by start and then kind.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, a ``probability``
    and ``is_base``. Spans of different kinds can overlap. A null or empty text has none. Each row
    is scanned in full and independently, with no shuffle, so ids may be null or duplicated.
    """
    return docs.select(
        "doc_id",
        apply_text_udf(docs.sparkSession, detector.spans, _SPANS_SCHEMA).alias("spans"),
    )


def redact(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, e.g. ``[EMAIL]``. Null texts stay null.

    Overlapping spans are merged and take the kind of the first span.
    """
    redacted_text = apply_text_udf(docs.sparkSession, detector.redacted, "string")
    return docs.withColumn("text", when(isnotnull("text"), redacted_text))
