"""Pearson correlations over pairwise-complete observations.

``r`` is null if either column is constant over those rows, and exactly 0 if its absolute value is below 1e-9.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabwright.functions.sql import array, literal, quote, quote_all, snap_to_zero
from tabwright.operators.ordering import window
from tabwright.operators.reshape import (
    COLUMN_INDEX,
    aggregate,
    column_name,
    melt_numbers,
    attach_column_names,
    with_columns,
)
from tabwright.operators.tasks import (
    numeric_array_sql,
    register_module_by_value,
    to_matrix,
)

# Round correlations to this many decimals when ranking, so floating-point summation order cannot break ties.
RANKING_DECIMALS = 9
_CANCELLATION_THRESHOLD = 1e-4

register_module_by_value(__name__)


def pearson_sql(products: str, squares_a: str, squares_b: str) -> str:
    """Build SQL for Pearson's r from the centered sums of products and squares."""
    r = f"least(1D, greatest(-1D, try_divide({products}, sqrt({squares_a}) * sqrt({squares_b}))))"
    return f"IF({squares_a} > 0 AND {squares_b} > 0, {snap_to_zero(r)}, NULL)"


def correlation_rank_sql(
    value: str, tiebreak_col: str, keys: Sequence[str] = ()
) -> str:
    """Build SQL for a correlation's 1-based rank: descending, nulls last, ties broken by ``tiebreak_col``."""
    return f"row_number() OVER ({window(keys, [f'round({value}, {RANKING_DECIMALS}) DESC NULLS LAST', tiebreak_col])})"


def correlation_aggregates(a: str, b: str) -> dict[str, str]:
    """Build the ``products``, ``squares_a`` and ``squares_b`` aggregate expressions for ``pearson_sql``."""
    pair_filter = f"FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"
    return {
        "products": f"regr_sxy({b}, {a})",
        "squares_a": f"IF(min({a}) {pair_filter} < max({a}) {pair_filter}, regr_sxx({b}, {a}), 0D)",
        "squares_b": f"IF(min({b}) {pair_filter} < max({b}) {pair_filter}, regr_syy({b}, {a}), 0D)",
    }


def _correlate_with_target(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    long_df = melt_numbers(
        df, columns, f"nanvl(DOUBLE({quote(target)}), NULL) AS target"
    )
    sums = aggregate(
        long_df,
        [COLUMN_INDEX],
        {
            "n_gaps": "count_if(value IS NULL)",
            **correlation_aggregates("value", "target"),
        },
    )
    return sums.selectExpr(
        COLUMN_INDEX,
        "n_gaps",
        f"{pearson_sql('products', 'squares_a', 'squares_b')} AS r",
    )


def rank_correlations(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Rank columns by their ``r`` with ``target``, both signed (``signed_place``) and absolute (``absolute_place``)."""
    return attach_column_names(
        _correlate_with_target(df, columns, target), columns
    ).selectExpr(
        "feature",
        "r",
        f"{correlation_rank_sql('r', 'feature')} AS signed_place",
        f"{correlation_rank_sql('abs(r)', 'feature')} AS absolute_place",
    )


def find_most_correlated_complete_column(
    df: DataFrame, columns: Sequence[str], target: str
) -> str | None:
    """Return the column without missing values that has the highest ``abs(r)`` with ``target``; break ties by name."""
    complete_df = _correlate_with_target(df, columns, target).filter(
        "n_gaps = 0 AND r IS NOT NULL"
    )
    candidates = complete_df.selectExpr(
        f"-round(abs(r), {RANKING_DECIMALS})", column_name(columns)
    ).collect()
    return min(candidates)[1] if candidates else None


def grouped_correlations(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute each group's full ``(keys..., column_a, column_b, n_rows, r)`` matrix for a few non-null columns."""
    aliases = [f"_b{i}" for i in range(len(columns))]
    long_df = melt_numbers(
        df,
        columns,
        *quote_all(keys),
        *(f"DOUBLE({quote(c)}) AS {b}" for c, b in zip(columns, aliases)),
    )
    aggs = {
        "n_rows": "count(1)",
        "variance": "IF(min(value) < max(value), var_pop(value), 0D)",
        "covariances": array(f"covar_pop(value, {b})" for b in aliases),
    }
    group_window = f"{window(keys, [COLUMN_INDEX])} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    matrix = with_columns(
        aggregate(long_df, [*keys, COLUMN_INDEX], aggs),
        {"variances": f"collect_list(variance) OVER ({group_window})"},
    )
    return matrix.selectExpr(
        "*", "posexplode(covariances) AS (b, covariance)"
    ).selectExpr(
        *quote_all(keys),
        f"{column_name(columns)} AS column_a",
        f"get({literal(list(columns))}, b) AS column_b",
        "n_rows",
        f"{pearson_sql('covariance', 'variance', 'variances[b]')} AS r",
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``(feature_a, feature_b, n_rows, r)`` for every column pair of a wide table, including the diagonal.

    Each task reduces its partition to per-pair moments using matrix products, so only the moments are shuffled.
    """
    vectors = df.selectExpr(f"{numeric_array_sql(columns)} AS numbers")
    moments_schema = "mean_a double, mean_b double, squares_a double, squares_b double, products double"
    partition_moments = vectors.mapInArrow(
        _compute_partition_moments, f"a int, b int, n bigint, {moments_schema}"
    )
    # Center the means on those of the largest partition, so a constant column sums to exactly 0.
    offsets = {
        f"d{side}": f"mean_{side} - max_by(mean_{side}, n) OVER (PARTITION BY a, b)"
        for side in "ab"
    }

    def pooled_moment_sql(moment: str, dx: str, dy: str) -> str:
        return (
            f"sum({moment} + n * {dx} * {dy}) - sum(n * {dx}) * sum(n * {dy}) / sum(n)"
        )

    aggs = {
        "n_rows": "sum(n)",
        "products": pooled_moment_sql("products", "da", "db"),
        "squares_a": pooled_moment_sql("squares_a", "da", "da"),
        "squares_b": pooled_moment_sql("squares_b", "db", "db"),
    }
    pair_moments = aggregate(
        with_columns(partition_moments, offsets), ["a", "b"], aggs
    ).hint("broadcast")
    all_pairs = df.sparkSession.range(0, len(columns), 1, 1).selectExpr(
        "INT(id) AS a", f"explode(sequence(INT(id), {len(columns) - 1})) AS b"
    )
    names = literal(list(columns))
    return all_pairs.join(pair_moments, ["a", "b"], "left").selectExpr(
        f"get({names}, a) AS feature_a",
        f"get({names}, b) AS feature_b",
        "coalesce(n_rows, 0) AS n_rows",
        f"{pearson_sql('products', 'squares_a', 'squares_b')} AS r",
    )


class _PairMoments(NamedTuple):
    """Square matrices whose entry [a, b] is a statistic of column a over the rows where neither a nor b is missing."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batch_moments = (
        _compute_pair_moments(to_matrix(batch["numbers"]))
        for batch in batches
        if len(batch)
    )
    if (first := next(batch_moments, None)) is None:
        return
    n, mean, squares, products = reduce(_merge_moments, batch_moments, first)
    a, b = np.nonzero(np.triu(n))
    yield pa.record_batch(
        {
            "a": a.astype(np.int32),
            "b": b.astype(np.int32),
            "n": n[a, b].astype(np.int64),
            "mean_a": mean[a, b],
            "mean_b": mean[b, a],
            "squares_a": squares[a, b],
            "squares_b": squares[b, a],
            "products": products[a, b],
        }
    )


def _compute_pair_moments(columns: np.ndarray) -> _PairMoments:
    has_value = ~np.isnan(columns)
    mask = has_value.astype(np.float64)
    origin = columns[np.arange(len(columns)), has_value.argmax(axis=1)][:, None]
    shifted = np.where(has_value, columns - origin, 0.0)
    n = mask @ mask.T
    sums = shifted @ mask.T
    raw_squares = np.square(shifted) @ mask.T
    offset = sums / np.maximum(n, 1)
    mean = np.where(n > 0, origin + offset, 0.0)
    squares = raw_squares - sums * offset
    products = shifted @ shifted.T - sums * offset.T
    # Pairs with values far from the origin suffer catastrophic cancellation above; recompute them individually.
    for a, b in zip(*np.nonzero(squares < _CANCELLATION_THRESHOLD * raw_squares)):
        pair = columns[[a, b]][:, has_value[a] & has_value[b]]
        pair_means = pair[:, 0] + (pair - pair[:, :1]).mean(axis=1)
        da, db = pair - pair_means[:, None]
        mean[a, b], squares[a, b] = pair_means[0], da @ da
        products[a, b] = products[b, a] = da @ db
    return _PairMoments(n, mean, squares, products)


def _merge_moments(left: _PairMoments, right: _PairMoments) -> _PairMoments:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1983)."""
    n = left.n + right.n
    delta = right.mean - left.mean
    right_fraction = right.n / np.maximum(n, 1)
    weight = left.n * right_fraction
    squares = left.squares + right.squares + weight * delta * delta
    return _PairMoments(
        n,
        left.mean + delta * right_fraction,
        squares,
        left.products + right.products + weight * delta * delta.T,
    )
