"""Seeded sampling with exact sizes: folds, train/validation/test splits and per-tree subsamples.

A seeded hash of the row id defines a random permutation. Rows are never sorted or shuffled: a few counting passes
(radix select) find the hash at each target rank, and membership is then a comparison with that threshold. The hash is
collision-free on integer ids, so sizes are exact, and results depend only on the ids, not on the physical layout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame

from tabwright.functions.sql import array, literal, quote
from tabwright.operators.reshape import with_columns

DEFAULT_SEED = 42
SPLITS = ("train", "validation", "test")

_BITS_PER_PASS = 10
_KEYS_IN_LAST_PASS = 4096
# Spark interprets higher-order array functions, so inline the sample predicates while the generated code stays small.
_MAX_INLINE_SAMPLES = 16


def compute_sample_size(count: int, ratio: float) -> int:
    """Return ``floor(count * ratio)`` without floating-point error, so that 0.29 of 100 is 29."""
    return int(count * Fraction(str(ratio)))


def _digest(*parts: object) -> int:
    return int.from_bytes(hashlib.sha256(repr(parts).encode()).digest()[:7])


def _key(salt: str, row_id: str) -> str:
    """Build the SQL for a row's hash sort key. Different salts give independent permutations."""
    return f"xxhash64({salt}, {quote(row_id)})"


def _bigint_array_sql(values: Sequence[int | None]) -> str:
    return f"CAST({literal(values)} AS array<bigint>)"


@dataclass(frozen=True)
class SampleSpec:
    """A permutation of the rows matching the SQL predicate ``among``; ``sizes`` maps their count to sample sizes."""

    salt: int
    sizes: Callable[[int], Sequence[int]]
    among: str = "true"


@dataclass
class _ThresholdSearch:
    """Radix select state for one target rank: the key prefix found so far and the rank among keys with that prefix."""

    shuffle: int
    rank: int
    n_keys: int
    prefix: int = 0
    threshold: int | None = None

    @property
    def is_settled(self) -> bool:
        return self.threshold is not None or self.rank == 0

    def narrow(self, prefixes: np.ndarray, counts: np.ndarray, shift: int) -> None:
        """Extend the prefix, given the sorted values of ``key >> shift`` that start with it and their counts."""
        cumulative_counts = counts.cumsum()
        idx = int(np.searchsorted(cumulative_counts, self.rank))
        self.prefix, self.n_keys = int(prefixes[idx]), int(counts[idx])
        self.rank -= int(cumulative_counts[idx]) - self.n_keys
        if self.rank == self.n_keys or shift == 0:
            self.threshold = ((self.prefix + 1) << shift) - 1


def _eligibility_sql(specs: Sequence[SampleSpec]) -> tuple[str, str]:
    """Build two SQL arrays: the distinct filter conditions, and each spec's index into them."""
    conditions = list(dict.fromkeys(spec.among for spec in specs))
    return array(conditions), literal([conditions.index(spec.among) for spec in specs])


def _find_key_thresholds(
    rows: DataFrame, row_id: str, specs: Sequence[SampleSpec]
) -> list[int | None]:
    """For each spec and size in order, find an inclusive key threshold selecting that many rows; None for size 0."""
    conditions, positions = _eligibility_sql(specs)
    salts_expr = f"posexplode({_bigint_array_sql([spec.salt for spec in specs])}) AS (shuffle, salt)"
    long_df = rows.selectExpr(
        f"{quote(row_id)} AS id", f"{conditions} AS eligible"
    ).selectExpr("*", salts_expr)
    keys = long_df.filter(f"eligible[{positions}[shuffle]]").selectExpr(
        "shuffle", f"{_key('salt', 'id')} AS key"
    )

    shift = 64 - _BITS_PER_PASS
    searches = []
    for spec_idx, (prefixes, counts) in enumerate(
        _count_prefixes(keys, shift, len(specs))
    ):
        for size in specs[spec_idx].sizes(total := int(counts.sum())):
            searches.append(search := _ThresholdSearch(spec_idx, size, total))
            if not search.is_settled:
                search.narrow(prefixes, counts, shift)

    while pending := [search for search in searches if not search.is_settled]:
        target_prefixes = [
            [s.prefix for s in pending if s.shuffle == spec_idx]
            for spec_idx in range(len(specs))
        ]
        candidate_keys = keys.filter(
            f"array_contains({array(map(_bigint_array_sql, target_prefixes))}[shuffle], shiftright(key, {shift}))"
        )
        fits_last_pass = max(search.n_keys for search in pending) <= _KEYS_IN_LAST_PASS
        new_bits = shift if fits_last_pass else min(shift, _BITS_PER_PASS)
        shift -= new_bits
        histograms = _count_prefixes(candidate_keys, shift, len(specs))
        for search in pending:
            prefixes, counts = histograms[search.shuffle]
            matches_prefix = prefixes >> new_bits == search.prefix
            search.narrow(prefixes[matches_prefix], counts[matches_prefix], shift)
    return [search.threshold for search in searches]


def _count_prefixes(
    keys: DataFrame, shift: int, n_specs: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the sorted values of ``key >> shift`` and their row counts for each spec."""
    prefixes_df = keys.selectExpr("shuffle", f"shiftright(key, {shift}) AS prefix")
    table = prefixes_df.groupBy("shuffle", "prefix").count().toArrow().sort_by("prefix")
    spec_indices, prefixes, counts = (column.to_numpy() for column in table.columns)
    return [
        (prefixes[spec_indices == idx], counts[spec_indices == idx])
        for idx in range(n_specs)
    ]


def sample_flags_sql(rows: DataFrame, row_id: str, specs: Sequence[SampleSpec]) -> str:
    """Build a SQL array of sample membership flags, one per spec. Each spec must have a single sample size."""
    if not specs:
        return "CAST(array() AS array<boolean>)"
    thresholds = _find_key_thresholds(rows, row_id, specs)
    if len(specs) <= _MAX_INLINE_SAMPLES:
        return array(
            f"coalesce(({spec.among}) AND {_key(f'{spec.salt}L', row_id)} <= {literal(threshold)}, false)"
            for spec, threshold in zip(specs, thresholds, strict=True)
        )
    conditions, positions = _eligibility_sql(specs)
    key = _key(f"{_bigint_array_sql([spec.salt for spec in specs])}[_draw]", row_id)
    is_sampled = (
        f"coalesce(_eligible[{positions}[_draw]] AND {key} <= _threshold, false)"
    )
    flags = f"transform({_bigint_array_sql(thresholds)}, (_threshold, _draw) -> {is_sampled})"
    return f"transform(array({conditions}), _eligible -> {flags})[0]"


def _random_split_sql(
    rows: DataFrame,
    row_id: str,
    salt: int,
    labels: Sequence[object],
    get_sizes: Callable[[int], Sequence[int]],
) -> str:
    """Build SQL that randomly assigns rows to splits of the given sizes; remaining rows get the last label."""
    thresholds = _find_key_thresholds(
        rows, row_id, [SampleSpec(salt, lambda n: list(accumulate(get_sizes(n))))]
    )
    key = _key(f"{salt}L", row_id)
    branches = " ".join(
        f"WHEN {key} <= {literal(threshold)} THEN {literal(label)}"
        for threshold, label in zip(thresholds, labels)
    )
    return f"CASE {branches} ELSE {literal(labels[-1])} END"


def fold_index_sql(
    rows: DataFrame, row_id: str, n_folds: int = 5, seed: int = DEFAULT_SEED
) -> str:
    """Build the SQL for each row's zero-based fold index. Fold sizes differ by at most one, larger folds first."""
    if n_folds < 2:
        raise ValueError("at least two folds are needed")

    def get_fold_sizes(n: int) -> list[int]:
        return [n // n_folds + (fold < n % n_folds) for fold in range(n_folds - 1)]

    return _random_split_sql(
        rows, row_id, _digest("fold", seed), range(n_folds), get_fold_sizes
    )


def assign_folds(
    rows: DataFrame, row_id: str, n_folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``fold`` column computed by ``fold_index_sql``."""
    return with_columns(rows, {"fold": fold_index_sql(rows, row_id, n_folds, seed)})


def assign_splits(
    rows: DataFrame,
    row_id: str,
    train: float = 0.8,
    validation: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split``: of n rows, ``floor(train * n)`` are train, ``floor(validation * n)`` validation, the rest test."""
    if min(train, validation) < 0 or train + validation > 1:
        raise ValueError(
            "the train and validation shares must not be negative or add up to more than 1"
        )

    def get_split_sizes(n: int) -> list[int]:
        return [compute_sample_size(n, train), compute_sample_size(n, validation)]

    return with_columns(
        rows,
        {
            "split": _random_split_sql(
                rows, row_id, _digest("split", seed), SPLITS, get_split_sizes
            )
        },
    )


def tree_sample_spec(
    tree_no: int, ratio: float, seed: int, among: str = "true"
) -> SampleSpec:
    """Return the spec for sampling one tree's training rows without replacement."""
    return SampleSpec(
        _digest("tree", seed, tree_no), lambda n: [compute_sample_size(n, ratio)], among
    )


def sample_tree_features(
    features: Sequence[str], tree_no: int, ratio: float, seed: int
) -> list[str]:
    """Sample the features (at least one) that a tree may split on, preserving input order."""
    shuffled = sorted(
        features, key=lambda name: _digest("feature", seed, tree_no, name)
    )
    sampled = set(shuffled[: max(1, compute_sample_size(len(features), ratio))])
    return [name for name in features if name in sampled]


def subsample(
    rows: DataFrame,
    row_id: str,
    features: Sequence[str],
    n_trees: int,
    sample_ratio: float,
    feature_ratio: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the boosting subsamples for ``seed``: one ``(tree_no, row id, features)`` row per tree and sampled row."""
    trees = range(1, n_trees + 1)
    flags = sample_flags_sql(
        rows,
        row_id,
        [tree_sample_spec(tree_no, sample_ratio, seed) for tree_no in trees],
    )
    tree_features = literal(
        [
            sample_tree_features(features, tree_no, feature_ratio, seed)
            for tree_no in trees
        ]
    )
    long_df = rows.selectExpr(quote(row_id), f"posexplode({flags}) AS (_tree, _drawn)")
    return long_df.filter("_drawn").selectExpr(
        "_tree + 1 AS tree_no",
        quote(row_id),
        f"get({tree_features}, _tree) AS features",
    )
