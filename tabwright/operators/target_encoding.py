"""Out-of-fold target encoding.

A training row is encoded with target statistics from rows with the same key in the *other* folds, so its own
label never leaks into its features. Any other row gets the mean encoding of the training rows with its key.
There is no smoothing and no prior. Feature names end in ``_kfold``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from tabwright.functions.derive import cross_name
from tabwright.functions.sql import array, literal, mean, quote, weighted_sum_of_squares
from tabwright.functions.statistics import (
    QUANTILES,
    ROW_STATS,
    StatisticsSpec,
    kurtosis,
    stat_column_name,
)
from tabwright.operators.base import Learned, Learner
from tabwright.operators.correlation import pearson_sql
from tabwright.operators.group_stats import (
    KEY_NO,
    KEY_VALUE,
    GroupFeaturesModel,
    SweepFeaturesModel,
    extend,
    add_join_keys,
    unpivot_keys,
    cast_keys_to_common_type,
)
from tabwright.operators.lookup import Lookup
from tabwright.operators.reshape import (
    COLUMN_INDEX,
    aggregate,
    melt_numbers,
    attach_column_names,
    with_columns,
)
from tabwright.operators.summaries import summarize_cells, drop_null_keys

SUFFIX = "_kfold"
_FOLD, _ROWS = "_fold", "_rows"

# Every statistic of n binary labels can be derived from the number of ones: sorted, they are zeros followed by ones.
_SUM_OF_SQUARES_SQL = "(DOUBLE(ones) * (n - ones) / n)"
_BINARY_STATISTICS = {
    "count": "n",
    "sum": "DOUBLE(ones)",
    "mean": "try_divide(ones, n)",
    "var": "try_divide(DOUBLE(ones) * (n - ones), DOUBLE(n) * (n - 1))",
    "std": "sqrt(try_divide(DOUBLE(ones) * (n - ones), DOUBLE(n) * (n - 1)))",
    "skew": "IF(n < 3, NULL, coalesce(try_divide((n - 2 * ones) * sqrt(DOUBLE(n) * (n - 1)), "
    "(n - 2) * sqrt(DOUBLE(ones) * (n - ones))), 0D))",
    "sem": "sqrt(try_divide(DOUBLE(ones) * (n - ones), n - 1)) / n",
    "kurt": kurtosis(
        "n",
        _SUM_OF_SQUARES_SQL,
        f"({_SUM_OF_SQUARES_SQL} * (1 - 3 * {_SUM_OF_SQUARES_SQL} / n))",
        "ones IN (0, n)",
    ),
    "size": "n",
    "any": "ones > 0",
    "all": "ones = n",
    "min": "DOUBLE(ones = n)",
    "max": "DOUBLE(ones > 0)",
    "nunique": "BIGINT(ones > 0) + BIGINT(ones < n)",
    **{
        name: f"least(1D, greatest(0D, {literal(q)} * (n - 1) - (n - ones - 1)))"
        for name, q in QUANTILES.items()
    },
}


def _range_check_sql(column: str, n_values: int, role: str) -> str:
    column_sql = quote(column)
    error_sql = f"raise_error({literal(f'{role} {column} must hold whole numbers from 0 to {n_values - 1}')})"
    return f"IF({column_sql} IN ({', '.join(map(str, range(n_values)))}), INT({column_sql}), {error_sql})"


def _count_by_fold(
    rows: DataFrame,
    keys: Sequence[str],
    label: str,
    fold: str,
    n_folds: int,
    weight: str = "1L",
) -> DataFrame:
    """Count rows and positives per observed key and fold: in-fold (``_rows``, ``own_ones``) and out-of-fold (``n``, ``ones``)."""
    input_exprs = (
        f"{_range_check_sql(fold, n_folds, 'fold')} AS f",
        f"{_range_check_sql(label, 2, 'label')} AS y",
        f"{weight} AS w",
    )
    fold_counts = array(
        f"struct(sum(IF(f = {f}, w, 0)) AS n, sum(IF(f = {f}, w * y, 0)) AS ones)"
        for f in range(n_folds)
    )
    agg_exprs = {
        "n": "sum(w)",
        "ones": "sum(w * y)",
        "first": "min(f)",
        "folds": fold_counts,
    }
    per_key_df = aggregate(rows.selectExpr(*keys, *input_exprs), keys, agg_exprs)
    per_fold_df = per_key_df.selectExpr(
        "*", f"posexplode(folds) AS ({_FOLD}, own)"
    ).filter("own.n > 0")
    return per_fold_df.selectExpr(
        *keys,
        _FOLD,
        f"{_FOLD} = first AS is_first_fold",
        f"own.n AS {_ROWS}",
        "own.ones AS own_ones",
        "n - own.n AS n",
        "ones - own.ones AS ones",
    )


def _compute_binary_stats(
    rows: DataFrame, keys: Sequence[str], encoder: TargetEncoder
) -> DataFrame:
    statistics, (label,) = encoder.statistics, encoder.statistics.columns
    counts_df = _count_by_fold(
        rows, keys, label, encoder.fold, encoder.n_folds, encoder.weight
    ).filter("n > 0")
    return counts_df.selectExpr(
        *keys,
        _FOLD,
        _ROWS,
        *(
            f"{_BINARY_STATISTICS[s]} AS {stat_column_name(i, s)}"
            for i, s in statistics.learned
        ),
    )


def _compute_general_stats(
    rows: DataFrame, keys: Sequence[str], encoder: TargetEncoder
) -> DataFrame:
    statistics = encoder.statistics
    fold_sql = _range_check_sql(encoder.fold, encoder.n_folds, "fold")
    long_df = melt_numbers(
        rows, statistics.columns, *keys, f"{fold_sql} AS f", f"{encoder.weight} AS w"
    )
    count_exprs = {
        "n": "sum(w)",
        "folds": array(f"sum(IF(f = {f}, w, 0))" for f in range(encoder.n_folds)),
    }
    per_fold_df = aggregate(
        long_df, [*keys, COLUMN_INDEX, "value"], count_exprs
    ).selectExpr("*", f"posexplode(folds) AS ({_FOLD}, own)")
    cells_df = per_fold_df.selectExpr(
        *keys,
        _FOLD,
        COLUMN_INDEX,
        "value",
        "own",
        "n - own AS n_rows",
        "IF(value IS NULL, 0, n - own) AS n",
    )
    size_exprs = {
        _ROWS: f"sum(own) FILTER (WHERE {COLUMN_INDEX} = 0)",
        "_others": "sum(n_rows)",
    }
    stats_df = summarize_cells(cells_df, [*keys, _FOLD], statistics.learned, size_exprs)
    return stats_df.filter(f"{_ROWS} > 0 AND _others > 0").drop("_others")


def _compute_out_of_fold_stats(
    rows: DataFrame, keys: Sequence[str], encoder: TargetEncoder
) -> DataFrame:
    """Compute out-of-fold statistics for every key and fold with rows both inside and outside that fold."""
    statistics = encoder.statistics
    binary = encoder.binary
    if statistics.extension == "value":
        raise ValueError(
            "an extension on the row's own value would leak the target into its encoding"
        )
    if unsupported_stats := ROW_STATS.intersection(
        stat for _, stat in statistics.learned
    ):
        raise ValueError(
            f"{sorted(unsupported_stats)} describe single rows and are no encodings"
        )
    if binary and len(statistics.columns) != 1:
        raise ValueError("a binary encoding describes exactly one label")
    return (_compute_binary_stats if binary else _compute_general_stats)(
        rows, keys, encoder
    )


def _add_suffix(features: Mapping[str, str]) -> dict[str, str]:
    return {name + SUFFIX: column for name, column in features.items()}


@dataclass(eq=False)
class TargetEncoderModel(Learned):
    """Applies out-of-fold encodings if the input has the fold column, and per-key mean encodings otherwise."""

    by_fold: GroupFeaturesModel | SweepFeaturesModel
    fold: str

    @cached_property
    def by_key(self) -> GroupFeaturesModel | SweepFeaturesModel:
        stats_df = self.by_fold.lookup.table
        keys = self.by_fold.lookup.keys[:-1]
        mean_exprs = {
            name: mean(name, _ROWS)
            for name in stats_df.columns
            if name not in (*keys, _FOLD, _ROWS)
        }
        lookup = Lookup(aggregate(stats_df, keys, mean_exprs), keys)
        if isinstance(self.by_fold, SweepFeaturesModel):
            return replace(self.by_fold, lookup=lookup, within=[])
        return replace(self.by_fold, lookup=lookup, on=self.by_fold.on[:-1])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return (
            self.by_fold if self.fold in dataset.columns else self.by_key
        ).transform(dataset)


@dataclass(eq=False)
class TargetEncoder(Learner):
    """Encodes the combination of ``keys`` with out-of-fold target ``statistics``. Folds are numbered from 0.

    With ``binary``, the target must be one 0/1 column, and its statistics are derived from two counts per key and fold.
    ``weight`` is a SQL expression for each training row's frequency weight.
    """

    keys: Sequence[str]
    statistics: StatisticsSpec
    binary: bool = True
    fold: str = "fold"
    n_folds: int = 5
    weight: str = "1L"

    def _fit(self, dataset: DataFrame) -> TargetEncoderModel:
        keyed_df, join_keys = add_join_keys(dataset, self.keys)
        stats_df = _compute_out_of_fold_stats(keyed_df, join_keys, self)
        lookup = Lookup(
            extend(stats_df, self.statistics, join_keys), [*join_keys, _FOLD]
        )
        features = _add_suffix(self.statistics.features(cross_name(self.keys)))
        return TargetEncoderModel(
            GroupFeaturesModel(lookup, [*self.keys, self.fold], features), self.fold
        )


@dataclass(eq=False)
class TargetEncoderSweep(TargetEncoder):
    """Encodes each column in ``keys`` independently, in a single pass over the data."""

    def _fit(self, dataset: DataFrame) -> TargetEncoderModel:
        key_exprs = cast_keys_to_common_type(dataset, self.keys)
        join_keys = [KEY_NO, KEY_VALUE]
        long_df = drop_null_keys(unpivot_keys(dataset, key_exprs), [KEY_VALUE])
        stats_df = _compute_out_of_fold_stats(long_df, join_keys, self)
        lookup = Lookup(
            extend(stats_df, self.statistics, [KEY_VALUE]), [*join_keys, _FOLD]
        )
        features = {
            key: _add_suffix(self.statistics.features(key)) for key in self.keys
        }
        return TargetEncoderModel(
            SweepFeaturesModel(lookup, key_exprs, features, [self.fold]), self.fold
        )


def build_leakage_report(
    rows: DataFrame,
    keys: Sequence[str],
    label: str,
    fold: str = "fold",
    n_folds: int = 5,
) -> DataFrame:
    """Report the label's correlation with the in-sample and out-of-fold target means for each key column.

    A high ``r_plain`` with a low ``r_oof`` indicates that the in-sample mean mostly leaks each row's own label. Both
    are computed over the ``n_encoded`` rows that have an out-of-fold mean. Only counts are shuffled, never input rows.
    """
    long_df = drop_null_keys(
        unpivot_keys(rows, cast_keys_to_common_type(rows, keys)), [KEY_VALUE]
    )
    counts_df = _count_by_fold(long_df, [KEY_NO, KEY_VALUE], label, fold, n_folds)
    encodings = {
        "plain": f"IF(n > 0, (ones + own_ones) / (n + {_ROWS}), NULL)",
        "oof": "try_divide(ones, n)",
    }
    agg_exprs = {
        "n_values": "count_if(is_first_fold)",
        "n_encoded": f"sum(IF(n > 0, {_ROWS}, 0))",
        "positives": "sum(IF(n > 0, own_ones, 0))",
    }
    label_mean = f"try_divide({agg_exprs['positives']}, {agg_exprs['n_encoded']})"
    for name in encodings:
        agg_exprs[f"{name}_squares"] = (
            f"IF(min({name}) < max({name}), {weighted_sum_of_squares(name, _ROWS)}, 0D)"
        )
        agg_exprs[f"{name}_products"] = (
            f"sum(own_ones * {name}) - sum({_ROWS} * {name}) * {label_mean}"
        )
    report_df = aggregate(
        with_columns(counts_df, {COLUMN_INDEX: KEY_NO, **encodings}),
        [COLUMN_INDEX],
        agg_exprs,
    )
    label_sum_of_squares = (
        "try_divide(DOUBLE(positives) * (n_encoded - positives), n_encoded)"
    )
    return attach_column_names(report_df, keys, "key_column").selectExpr(
        "key_column",
        "coalesce(n_values, 0) AS n_values",
        "coalesce(n_encoded, 0) AS n_encoded",
        *(
            f"{pearson_sql(f'{name}_products', f'{name}_squares', label_sum_of_squares)} AS r_{name}"
            for name in encodings
        ),
    )
