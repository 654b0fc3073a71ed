"""Language identification with averaged subword embeddings (Joulin et al., "Bag of Tricks", 2017).

A subword is a character n-gram (n = 1 to 4) of a lower-cased word, including the word boundaries. Subwords are hashed
to rows of an embedding table. A text is represented by its mean subword embedding, which a linear softmax layer maps
to probabilities. Both layers are trained by stochastic gradient descent on a bounded sample. A fifth of the sample is
held out to calibrate the two rejection criteria: low confidence, and too few subwords seen in training.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabwright.llm.arrays import lengths_to_offsets
from tabwright.llm.frames import text_or_empty, add_computed_columns
from tabwright.llm.sampling import balanced_sample

UNDETERMINED = "und"

_MAX_SUBWORD_LENGTH = 4
_BUCKET_BITS = 18
# 32-bit golden ratio multiplier (Fibonacci hashing).
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BOUNDARY = ord(" ")
_CHUNK_CHARS = 1 << 15
_DIMENSIONS = 16
_EXCERPTS_PER_STEP = 64
_EXCERPT_CHARS = 24
_LEARNING_RATE = 1.0
_CALIBRATION_INTERVAL = 5


def _normalize_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return lower-cased code points and per-text offsets. Non-letters and both ends of a text become boundaries."""
    code_points = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), np.uint32
    )
    distinct_points = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(distinct_points[-1] + 1, np.uint32)
    lookup[distinct_points] = [
        ord(char.lower()[0]) if char.isalpha() else _BOUNDARY
        for char in map(chr, distinct_points)
    ]
    return lookup[code_points], lengths_to_offsets([len(text) + 2 for text in texts])


def _hash_subwords(code_points: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Hash the subwords starting at ``positions`` to buckets along a new first axis. Bucket 0 means no subword."""
    buckets = np.empty((_MAX_SUBWORD_LENGTH, *positions.shape), np.intp)
    hashes = np.zeros(positions.shape, np.uint32)
    has_letter = np.zeros(positions.shape, bool)
    within_word = np.ones(positions.shape, bool)
    for i in range(_MAX_SUBWORD_LENGTH):
        chars = code_points.take(positions + i, mode="clip")
        is_letter = chars != _BOUNDARY
        hashes = (hashes + chars) * _HASH_MULTIPLIER
        has_letter |= is_letter
        buckets[i] = ((hashes >> np.uint32(32 - _BUCKET_BITS)) + np.uint32(1)) * (
            has_letter & within_word
        )
        if i:
            within_word &= is_letter
    return buckets


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def _descend(
    code_points: np.ndarray,
    offsets: np.ndarray,
    targets: np.ndarray,
    n_languages: int,
    steps: int,
    seed: int,
) -> np.ndarray:
    """Train both layers by SGD on short random excerpts and return their product: a logit per language and bucket."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros(((1 << _BUCKET_BITS) + 1, _DIMENSIONS), np.float32)
    output_weights = rng.normal(size=(_DIMENSIONS, n_languages)).astype(np.float32)
    for step in range(steps):
        learning_rate = _LEARNING_RATE * (1 - step / steps)
        batch_indices = rng.integers(len(targets), size=_EXCERPTS_PER_STEP)
        first = offsets[batch_indices]
        last = offsets[batch_indices + 1] - 1
        starts = rng.integers(first, np.maximum(first, last - _EXCERPT_CHARS) + 1)
        buckets = _hash_subwords(
            code_points, np.minimum(starts + np.arange(_EXCERPT_CHARS)[:, None], last)
        )
        buckets = buckets.reshape(-1, _EXCERPTS_PER_STEP)
        counts = np.maximum(np.count_nonzero(buckets, axis=0), 1).astype(np.float32)[
            :, None
        ]
        hidden = embeddings[buckets].sum(axis=0) / counts
        errors = _softmax(hidden @ output_weights)
        errors[np.arange(len(batch_indices)), targets[batch_indices]] -= 1
        flat_indices = buckets[..., None] * _DIMENSIONS + np.arange(_DIMENSIONS)
        updates = np.broadcast_to(
            learning_rate * errors @ output_weights.T / counts, flat_indices.shape
        )
        np.subtract.at(embeddings.ravel(), flat_indices.ravel(), updates.ravel())
        embeddings[0] = 0
        output_weights -= learning_rate * hidden.T @ errors / len(batch_indices)
    return output_weights.T @ embeddings.T


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Averaging and the output layer are linear, so they are stored as one logit table.

    The mean logits of a text with n subwords are multiplied by ``sharpness * n / (n + damping)``, which lowers
    confidence on short texts. ``familiar`` marks the buckets seen in training.
    """

    languages: tuple[str, ...]
    logits: np.ndarray
    familiar: np.ndarray
    sharpness: float = 1.0
    damping: float = 0.0
    least_familiarity: float = 0.0

    def transform(
        self, docs: DataFrame, text_col: str = "text", min_confidence: float = 0.5
    ) -> DataFrame:
        """Add or replace ``lang_pred``, ``lang_score`` (its calibrated probability) and ``lang_rejected``.

        A rejected text still gets its most likely language. If a text is null or has no letters, or the model has
        no languages, the text is rejected with ``und`` and a score of 0. Ties go to the first language in
        alphabetical order. Each row is scored independently on its full text, without a shuffle.
        """
        output_schema = "lang_pred string, lang_score double, lang_rejected boolean"
        return add_computed_columns(
            docs,
            text_or_empty(text_col),
            lambda texts: self.predict(texts, min_confidence),
            output_schema,
        )

    def predict(
        self, texts: pa.Array, min_confidence: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if not self.languages:
            return (
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                np.ones(len(texts), bool),
            )
        logits, coverage, counts = self._means(texts.to_pylist())
        probabilities = self._probabilities(logits, counts)
        labels = np.where(
            counts > 0,
            np.array(self.languages, object)[probabilities.argmax(axis=1)],
            UNDETERMINED,
        )
        scores = np.where(counts > 0, probabilities.max(axis=1), 0.0)
        return (
            labels,
            scores,
            (counts == 0)
            | (scores < min_confidence)
            | (coverage < self.least_familiarity),
        )

    def calibrated(
        self, texts: list[str], targets: np.ndarray, seed: int
    ) -> LanguageModel:
        """Return a copy scaled to minimise log loss on held-out texts and on excerpts of 4 to 256 characters.

        The rejection threshold for coverage (the fraction of a text's subwords seen in training) is set to half
        the 1st percentile of coverage over these samples.
        """
        rng = np.random.default_rng(seed)
        sizes = 2 ** rng.integers(2, 9, len(texts))
        starts = rng.integers(np.maximum([len(text) for text in texts] - sizes, 0) + 1)
        excerpts = [
            text[start : start + size]
            for text, start, size in zip(texts, starts, sizes)
        ]
        logits, coverage, counts = self._means(texts + excerpts)
        # Smooth the targets as in Platt scaling, so that an error-free sample does not make the model overconfident.
        smoothed_targets = (
            np.eye(len(self.languages))[np.tile(targets, 2)] * len(counts) + 1
        ) / len(counts)

        def log_loss(model: LanguageModel) -> float:
            return -(
                smoothed_targets * np.log(model._probabilities(logits, counts) + 1e-300)
            ).sum()

        min_coverage = float(np.quantile(coverage[counts > 0], 0.01)) / 2
        grid = product(2.0 ** np.arange(-3, 4.5, 0.5), (0, 8, 32, 128, 512))
        return min(
            (
                replace(self, sharpness=s, damping=d, least_familiarity=min_coverage)
                for s, d in grid
            ),
            key=log_loss,
        )

    def _means(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's mean logits, fraction of subwords seen in training, and subword count."""
        code_points, offsets = _normalize_code_points(texts)
        totals = np.zeros((len(self.languages) + 2, len(texts)))
        for start in range(0, len(code_points), _CHUNK_CHARS):
            positions = np.arange(start, min(start + _CHUNK_CHARS, len(code_points)))
            first, last = np.searchsorted(offsets, positions[[0, -1]], "right") - 1
            local_offsets = np.maximum(offsets[first : last + 1] - start, 0)
            buckets = _hash_subwords(code_points, positions)
            for total, table in zip(totals, [*self.logits, self.familiar]):
                total[first : last + 1] += np.add.reduceat(
                    table.take(buckets).sum(axis=0), local_offsets, dtype=float
                )
            totals[-1, first : last + 1] += np.add.reduceat(
                np.count_nonzero(buckets, axis=0), local_offsets
            )
        means = totals[:-1] / np.maximum(totals[-1], 1)
        return means[:-1].T, means[-1], totals[-1]

    def _probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _softmax(
            logits
            * (self.sharpness * counts / np.maximum(counts + self.damping, 1))[:, None]
        )


def fit_language_model(
    examples: DataFrame,
    label_col: str = "lang",
    text_col: str = "text",
    *,
    max_rows: int = 4000,
    max_bytes: int = 8 << 20,
    steps_per_language: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on a sample of at most ``max_rows`` texts and ``max_bytes``, balanced across languages.

    Rows without a label or without letters are ignored, and duplicate rows count once. If no row is usable, the
    model has no languages. If every language has fewer than five texts, calibration is skipped.
    """
    sample = balanced_sample(
        examples, label_col, text_col, max_rows, max_bytes
    ).to_pydict()
    usable_rows = [
        (label, text)
        for label, text in zip(sample["label"], sample["text"])
        if any(map(str.isalpha, text))
    ]
    if not usable_rows:
        return LanguageModel((), np.empty(0), np.empty(0))
    labels, texts = np.array(usable_rows, object).T
    languages, first_indices, targets = np.unique(
        labels, return_index=True, return_inverse=True
    )
    is_holdout = (
        np.arange(len(texts)) - first_indices[targets]
    ) % _CALIBRATION_INTERVAL == _CALIBRATION_INTERVAL - 1

    code_points, offsets = _normalize_code_points(texts[~is_holdout].tolist())
    logits = _descend(
        code_points,
        offsets,
        targets[~is_holdout],
        len(languages),
        steps_per_language * len(languages),
        seed,
    )
    seen_buckets = np.zeros(logits.shape[1], np.float32)
    for start in range(0, len(code_points), _CHUNK_CHARS):
        seen_buckets[
            _hash_subwords(code_points, np.arange(start, start + _CHUNK_CHARS))
        ] = 1
    seen_buckets[0] = 0
    model = LanguageModel(tuple(languages), logits, seen_buckets)
    return (
        model.calibrated(texts[is_holdout].tolist(), targets[is_holdout], seed)
        if is_holdout.any()
        else model
    )
