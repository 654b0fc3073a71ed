"""Text quality classification using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a binary vector of hashed n-grams. Each feature is scaled by the n-gram's log-count ratio
between high- and low-quality texts, and the vector is L2-normalized. A linear model with hinge loss is then
fitted by dual coordinate descent (Hsieh et al., 2008).

Features are n-grams of one or two words and of one to three word shapes. Shape features let the model detect all-caps
text, symbol sequences and consecutive repeats even for out-of-vocabulary words.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.arrays import (
    TokenizedTexts,
    changes,
    flatten_bytes,
    offsets_to_run_ids,
    iter_slices_by_size,
    split_words,
    compute_window_hashes,
)
from tabwright.llm.frames import column, text_or_empty, add_computed_columns
from tabwright.llm.sampling import balanced_sample
from tabwright.operators.tasks import to_numpy

MAX_EXAMPLES = 5000

_FEATURE_BITS = 20
_WORD_NGRAMS = (1, 2)
_SHAPE_NGRAMS = (1, 2, 3)
_FIT_CHUNK_BYTES = 1 << 20
_MAX_EPOCHS = 50
_TOLERANCE = 0.01

# Map bytes to character classes: uppercase, lowercase (including non-ASCII) and digit. Other bytes map to themselves.
_BYTE_CLASSES = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.ascii_lowercase).encode()
        + bytes(range(128, 256))
        + string.digits.encode(),
        b"A" * 26 + b"a" * (26 + 128) + b"0" * 10,
    ),
    np.uint8,
).astype(np.uint64)


def _compute_word_shapes(words: TokenizedTexts, text_indices: np.ndarray) -> np.ndarray:
    """Encode each word's shape: the classes of its first and last two bytes, and whether it repeats the previous word."""
    data, offsets = flatten_bytes(words.vocabulary)
    first, last = offsets[:-1], offsets[1:] - 1
    shapes = np.zeros(len(first), np.uint64)
    for position in (first, np.maximum(first, last - 1), last):
        shapes = (
            shapes + _BYTE_CLASSES[data.take(position, mode="clip")]
        ) << np.uint64(8)
    return shapes[words.codes] + changes(words.codes, text_indices)


def extract_ngram_features(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, n-gram hash) pairs as two arrays, in ascending order."""
    words = split_words(texts)
    if not len(words.codes):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    text_indices = offsets_to_run_ids(words.bounds)
    pairs = []
    for tokens, sizes in (
        (words.hashes(), _WORD_NGRAMS),
        (_compute_word_shapes(words, text_indices), _SHAPE_NGRAMS),
    ):
        for n in sizes:
            features = (
                compute_window_hashes(tokens, n) >> np.uint64(64 - _FEATURE_BITS)
            ).view(np.int64)
            rows = text_indices[: len(features)]
            pairs.append(
                (rows << _FEATURE_BITS | features)[rows == text_indices[n - 1 :]]
            )
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[changes(pairs)]
    return pairs >> _FEATURE_BITS, pairs & (1 << _FEATURE_BITS) - 1


def compute_log_count_ratios(
    examples: list[np.ndarray], is_positive: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in positive versus negative texts, or 0 if unseen."""
    counts = np.zeros((2, 1 << _FEATURE_BITS))
    for features, label in zip(examples, is_positive):
        counts[int(label), features] += 1
    is_seen = counts.any(axis=0)
    negative_counts, positive_counts = counts[:, is_seen] + smoothing
    ratios = np.zeros(1 << _FEATURE_BITS, np.float32)
    ratios[is_seen] = np.log(
        (positive_counts / positive_counts.sum())
        / (negative_counts / negative_counts.sum())
    )
    return ratios


def dual_coordinate_descent(
    examples: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    n_features: int,
    cost: float,
    seed: int,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias minimizing ``(|w|^2 + bias^2) / 2 + cost * hinge losses`` over sparse examples.

    ``labels`` must be +1 or -1.
    """
    rng = np.random.default_rng(seed)
    weights = np.zeros(n_features)
    bias = 0.0
    duals = np.zeros(len(examples))
    for _ in range(_MAX_EPOCHS):
        max_delta = 0.0
        for i in rng.permutation(len(examples)):
            features, values = examples[i]
            gradient = labels[i] * (weights[features] @ values + bias) - 1
            delta = (
                min(max(duals[i] - gradient / (values @ values + 1), 0), cost)
                - duals[i]
            )
            if delta:
                duals[i] += delta
                weights[features] += delta * labels[i] * values
                bias += delta * labels[i]
                max_delta = max(max_delta, abs(delta))
        if max_delta < _TOLERANCE * cost:
            break
    return weights, float(bias)


@dataclass(frozen=True)
class QualityModel:
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def transform(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``quality_score``, from 0 to 1. A score of 0.5 or more indicates high quality.

        The score ranks texts but is not a calibrated probability. Null or empty texts have no n-grams and are scored
        on the bias alone. Each row is scored in full, independently and without a shuffle.
        """
        return add_computed_columns(
            docs,
            text_or_empty(text_col),
            lambda texts: [self.scores(texts)],
            "quality_score double",
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        rows, features = extract_ngram_features(texts)
        values = self.ratios[features]
        norms = np.sqrt(np.bincount(rows, values * values, len(texts)))
        dot_products = np.bincount(rows, values * self.weights[features], len(texts))
        return (
            1 + np.tanh(dot_products / np.where(norms > 0, norms, 1) + self.bias)
        ) / 2


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return ``text`` and ``quality`` for up to ``max_rows`` of ``labels``, half per class. Null ids never match.

    When labels are in a separate table, sampling them first allows a broadcast join and avoids shuffling the texts.
    """
    labels = labels.select(
        column(id_col).alias("id"), column(label_col).try_cast("int").alias("quality")
    ).dropna()
    negatives, positives = (
        labels.filter(f"quality = {n}").orderBy(F.xxhash64("id")).limit(max_rows // 2)
        for n in (0, 1)
    )
    texts = docs.select(
        column(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    return texts.join(F.broadcast(negatives.union(positives)), "id").drop("id")


def fit_quality_model(
    examples: DataFrame,
    label_col: str = "quality",
    text_col: str = "text",
    *,
    max_rows: int = MAX_EXAMPLES,
    max_bytes: int = 16 << 20,
    cost: float = 1.0,
    smoothing: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Fit on a sample capped at ``max_rows`` and ``max_bytes``, split evenly between labels 1 (high quality) and 0.

    Rows with any other label or a null label are dropped, and duplicate rows count once. If only one class is
    present, texts are scored as that class. With no examples, every text scores 0.5.
    """
    labelled = examples.select(
        column(label_col).try_cast("int").alias("label"),
        text_or_empty(text_col).alias("text"),
    )
    sample = balanced_sample(
        labelled.filter("label IN (0, 1)"), "label", "text", max_rows, max_bytes
    )
    feature_sets = []
    for chunk in iter_slices_by_size(
        to_numpy(pc.binary_length(sample["text"])), _FIT_CHUNK_BYTES
    ):
        texts = sample["text"][chunk]
        rows, features = extract_ngram_features(texts)
        feature_sets += np.split(
            features.astype(np.int32), np.searchsorted(rows, np.arange(1, len(texts)))
        )
    is_positive = to_numpy(pc.equal(sample["label"], "1"))
    ratios = compute_log_count_ratios(feature_sets, is_positive, smoothing)
    vectors = [
        (features, ratios[features] / (np.linalg.norm(ratios[features]) or 1))
        for features in feature_sets
    ]
    weights, bias = dual_coordinate_descent(
        vectors, np.where(is_positive, 1.0, -1.0), len(ratios), cost, seed
    )
    return QualityModel(ratios, weights.astype(np.float32), bias)
