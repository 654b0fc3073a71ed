"""PII detection and redaction using gradient boosting over candidate spans.

Strict pattern matches are always included. Loose patterns generate additional, overlapping candidates, which boosted
trees score on format and context. A calibrated threshold per PII kind determines which candidates are added.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tabwright.llm.frames import column, text_or_empty, add_computed_columns
from tabwright.llm.pii.examples import Example, generate_examples
from tabwright.llm.pii.features import extract_span_features
from tabwright.llm.pii.spans import (
    PREFILTER_PATTERN,
    PII_KINDS,
    Span,
    find_candidate_spans,
    in_order,
    strict_spans,
)
from tabwright.llm.pii.trees import BoostedTrees, fit_trees

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_CANDIDATE_BATCH_SIZE = 4096
_CALIBRATION_INTERVAL = 4


def calibrate_threshold(
    margins: np.ndarray, labels: np.ndarray, min_probability: float
) -> float:
    """Return the margin above which the isotonic fit of ``labels`` on ``margins`` exceeds ``min_probability``.

    This is where the cumulative sum of ``label - min_probability`` peaks, in descending margin order. Calibration
    requires both classes; if either is missing, the margins are interpreted directly as log odds.
    """
    if labels.all() or not labels.any():
        return float(np.log(min_probability / (1 - min_probability)))
    levels, level_indices = np.unique(-margins, return_inverse=True)
    best_index = np.concatenate(
        [[0], np.bincount(level_indices, labels - min_probability).cumsum()]
    ).argmax()
    thresholds = np.concatenate(
        [[np.inf], -(levels[:-1] + levels[1:]) / 2, [-levels[-1]]]
    )
    return float(thresholds[best_index])


def _resolve_overlaps(
    text_length: int, strict_matches: list[Span], ranked_spans: Iterable[Span]
) -> Iterator[Span]:
    """Yield the candidates that overlap neither a strict match nor a higher-ranked selected span.

    An email candidate may extend an existing span, because the strict pattern allows a narrower character set.
    """
    covered = np.zeros(text_length, bool)
    for span in strict_matches:
        covered[span.start : span.end] = True
    for span in ranked_spans:
        is_covered = covered[span.start : span.end]
        if not (is_covered.all() if span.kind == "email" else is_covered.any()):
            is_covered[:] = True
            yield span


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for span in spans:
        if span.start >= position:
            parts += [text[position : span.start], f"<{span.kind.upper()}>"]
        position = max(position, span.end)
    return "".join(parts) + text[position:]


@dataclass(frozen=True)
class PiiDetector:
    """A fitted PII detector.

    Each row is processed in full, independently and without a shuffle, so ids and duplicates do not affect results.
    """

    trees: BoostedTrees
    thresholds: dict[str, float]

    def find(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``strict_spans`` and ``pii_spans`` (strict matches plus spans accepted by the classifier).

        Both are arrays of kind, start and exclusive end in code points, ordered by start and then by kind. Strict
        spans of different kinds may overlap. A null or empty text has no spans.
        """
        return add_computed_columns(
            docs,
            text_or_empty(text_col),
            self.spans,
            f"strict_spans {_SPANS_SCHEMA}, pii_spans {_SPANS_SCHEMA}",
        )

    def redact(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``redacted``, the text with each PII span replaced by a tag such as ``<EMAIL>``.

        Nulls are preserved. Overlapping spans are merged and use the first span's tag.
        """

        def redact_batch(texts: pa.Array) -> list[list[str | None]]:
            _, pii_spans = self.spans(texts)
            return [
                [
                    text and _redact_spans(text, spans)
                    for text, spans in zip(texts.to_pylist(), pii_spans)
                ]
            ]

        return add_computed_columns(
            docs, column(text_col).cast("string"), redact_batch, "redacted string"
        )

    def spans(self, texts: pa.Array) -> tuple[list[list[Span]], list[list[Span]]]:
        """Return the strict matches and all PII spans for each text."""
        strict = [[] for _ in range(len(texts))]
        pii_spans = [[] for _ in range(len(texts))]
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        ).to_pylist():
            text = texts[row].as_py()
            strict[row] = strict_spans(text)
            pii_spans[row] = in_order(
                [
                    *strict[row],
                    *_resolve_overlaps(len(text), strict[row], self._accepted(text)),
                ]
            )
        return strict, pii_spans

    def _accepted(self, text: str) -> list[Span]:
        """Return the candidates that meet their kind's threshold, sorted by descending margin and then by start."""
        candidates, accepted = find_candidate_spans(text), []
        while spans := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
            margins = self.trees.margins(
                np.array([extract_span_features(text, span) for span in spans])
            )
            accepted += [
                (-m, span.start, span)
                for m, span in zip(margins, spans)
                if m >= self.thresholds[span.kind]
            ]
        return [span for *_, span in sorted(accepted)]


def fit_pii_detector(
    examples: Iterable[Example] | None = None,
    *,
    max_examples: int = 20_000,
    n_trees: int = 60,
    min_probability: float = 0.5,
) -> PiiDetector:
    """Fit a detector on the first ``max_examples`` (sentence, true spans) pairs, using synthetic data by default.

    Every fourth sentence is held out to calibrate the thresholds, so that a span is added when the calibrated
    probability for its kind and score exceeds ``min_probability``. A lower value redacts more.
    """
    features, labels, kinds, is_held_out = [], [], [], []
    for i, (text, true_spans) in enumerate(
        islice(generate_examples() if examples is None else examples, max_examples)
    ):
        for span in find_candidate_spans(text):
            features.append(extract_span_features(text, span))
            labels.append(span in true_spans)
            kinds.append(span.kind)
            is_held_out.append(i % _CALIBRATION_INTERVAL == _CALIBRATION_INTERVAL - 1)
    if all(is_held_out):
        raise ValueError("the examples hold no candidate spans to learn from")
    features, labels, kinds, is_held_out = map(
        np.array, (features, labels, kinds, is_held_out)
    )
    trees = fit_trees(features[~is_held_out], labels[~is_held_out], n_trees)

    def compute_threshold(mask: np.ndarray) -> float:
        return calibrate_threshold(
            trees.margins(features[mask]), labels[mask], min_probability
        )

    return PiiDetector(
        trees,
        {kind: compute_threshold(is_held_out & (kinds == kind)) for kind in PII_KINDS},
    )
