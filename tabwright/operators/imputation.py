"""Missing value imputation: constant, training mode or mean, sequential hot-deck, and donor matching by key.

Both null and NaN are treated as missing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.sql import quote, struct
from tabwright.operators.base import Learned, Learner
from tabwright.operators.correlation import find_most_correlated_complete_column
from tabwright.operators.lookup import Lookup, row_size_sql
from tabwright.operators.ordering import (
    SLICE_COL,
    UNSLICED,
    assign_range_slices,
    descending,
    window,
)
from tabwright.operators.reshape import (
    COLUMN_INDEX,
    aggregate,
    melt_numbers,
    melt_typed,
    nan_to_null,
    with_columns,
)
from tabwright.sources.workspace import checkpoint_with_metrics, constant_array


@dataclass(eq=False)
class ImputerModel(Learned):
    """Imputes each column with its entry in ``values``. If that entry is None, missing values become null."""

    values: Mapping[str, Any]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fill_exprs = {
            column: F.coalesce(quote(column), F.lit(value))
            for column, value in self.values.items()
            if value is not None
        }
        return nan_to_null(dataset, list(self.values)).withColumns(fill_exprs)

    def fills(self, column: str) -> str:
        """Return a SQL predicate for whether ``transform`` would impute ``column``. Assumes NaN is already null."""
        return "false" if self.values[column] is None else f"({quote(column)} IS NULL)"


def fill_constant(df: DataFrame, columns: Sequence[str], value: Any = 0) -> DataFrame:
    return ImputerModel(dict.fromkeys(columns, value)).transform(df)


@dataclass(eq=False)
class ModeImputer(Learner):
    """Imputes each column with its most frequent training value, the lowest on ties. Supports any column type."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> ImputerModel:
        long_df, value_col_by_column = melt_typed(dataset, self.columns)
        value_cols = long_df.columns[1:]
        counts_df = (
            long_df.dropna("all", subset=value_cols).groupBy(*long_df.columns).count()
        )
        modes_df = aggregate(
            counts_df,
            [COLUMN_INDEX],
            {"mode": f"min(struct(-count, {', '.join(value_cols)}))"},
        )
        modes = dict(modes_df.collect())
        return ImputerModel(
            {
                name: modes[i][value_col_by_column[name]] if i in modes else None
                for i, name in enumerate(self.columns)
            }
        )


@dataclass(eq=False)
class MeanImputer(Learner):
    """Imputes each numeric column with its training mean."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> ImputerModel:
        means = dict(
            melt_numbers(dataset, self.columns)
            .groupBy(COLUMN_INDEX)
            .avg("value")
            .collect()
        )
        return ImputerModel({name: means.get(i) for i, name in enumerate(self.columns)})


def fill_sequentially(
    df: DataFrame, column: str, row_id: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Apply sequential hot-deck imputation: forward-fill ``column``, then backfill any leading missing values.

    Rows are ordered globally by ``order_by`` and then ``row_id``. Adds ``donor_id``, the id of the row that
    supplied the value, or null if the row was not imputed.
    """
    order_by = [*order_by, quote(row_id)]
    value_expr = quote(column)
    sliced_df, _ = assign_range_slices(nan_to_null(df, [column]), order_by)
    donor_expr = f"IF({value_expr} IS NULL, NULL, struct({value_expr} AS value, {quote(row_id)} AS id))"
    preceding_donor = F.expr(
        f"last({donor_expr}, true) OVER ({window([SLICE_COL], order_by)} ROWS UNBOUNDED PRECEDING)"
    )
    fallback_donor = _cross_slice_donor(
        sliced_df.filter(f"{value_expr} IS NOT NULL"), donor_expr, struct(order_by)
    )
    output_exprs = {
        column: "_donor.value",
        "donor_id": f"IF({value_expr} IS NULL, _donor.id, NULL)",
    }
    return with_columns(
        sliced_df.withColumn("_donor", F.coalesce(preceding_donor, fallback_donor)),
        output_exprs,
    ).drop(SLICE_COL, "_donor")


def _cross_slice_donor(donors_df: DataFrame, donor_expr: str, sort_key: str) -> Column:
    """Return the fallback for rows with no preceding donor in their slice.

    This is the last donor in an earlier slice, or the first donor overall if there is none.
    """
    boundary_donors = aggregate(
        donors_df,
        [SLICE_COL],
        {
            "first": f"min_by({donor_expr}, {sort_key})",
            "last": f"max_by({donor_expr}, {sort_key})",
        },
    )
    boundary_donors = boundary_donors.toArrow().sort_by(SLICE_COL)
    if not len(boundary_donors):
        return F.lit(None)
    slice_ids = boundary_donors[SLICE_COL].to_numpy()
    candidates = pa.concat_arrays(
        [
            boundary_donors["first"].combine_chunks()[:1],
            boundary_donors["last"].combine_chunks(),
        ]
    )
    donor_by_slice = candidates.take(
        slice_ids.searchsorted(np.arange(UNSLICED, slice_ids[-1] + 2))
    )
    return F.get(
        constant_array(donors_df.sparkSession, donor_by_slice),
        F.expr(f"least({SLICE_COL}, {slice_ids[-1] + 1}) - ({UNSLICED})"),
    )


def fill_by_correlated_order(
    df: DataFrame, column: str, row_id: str, candidate_cols: Sequence[str]
) -> tuple[DataFrame, str | None]:
    """Impute sequentially, in descending order of the fully populated candidate most correlated with ``column``.

    Also returns that sort column, or None if no candidate qualifies and rows were ordered by row id alone.
    """
    sort_col = find_most_correlated_complete_column(
        df, [name for name in candidate_cols if name != column], column
    )
    return (
        fill_sequentially(
            df, column, row_id, descending(df, sort_col) if sort_col else []
        ),
        sort_col,
    )


@dataclass(eq=False)
class DonorImputer(Learner):
    """Selects a donor per ``key`` and overall: the highest-id training row with a non-missing value."""

    column: str
    key: str
    row_id: str

    def _fit(self, dataset: DataFrame) -> DonorImputerModel:
        value_expr = quote(self.column)
        row_id = quote(self.row_id)
        donors_df = nan_to_null(dataset, [self.column, self.key]).filter(
            f"{value_expr} IS NOT NULL"
        )
        last_donors_df = aggregate(
            donors_df,
            [self.key],
            {"_donor": f"max({row_id})", "_given": f"max_by({value_expr}, {row_id})"},
        )
        metric_exprs = (
            f"coalesce(sum({row_size_sql(last_donors_df)}), 0)",
            "max(_donor)",
            "max_by(_given, _donor)",
        )
        lookup_df, (n_bytes, last_id, last_value) = checkpoint_with_metrics(
            last_donors_df, *metric_exprs
        )
        return DonorImputerModel(
            self.column, Lookup(lookup_df, [self.key], n_bytes), last_id, last_value
        )


@dataclass(eq=False)
class DonorImputerModel(Learned):
    """Imputes missing values from the donor with the same key, falling back to the last donor overall.

    Adds ``donor_id`` and ``origin``, which is ``own``, the key column's name, ``last`` or ``none``.
    """

    column: str
    by_key: Lookup
    last_id: Any
    last_value: Any

    def _transform(self, dataset: DataFrame) -> DataFrame:
        joined_df = self.by_key.attach(nan_to_null(dataset, [self.column]))
        is_missing = F.isnull(quote(self.column))
        is_matched = F.isnotnull("_donor")
        fallback_origin = "none" if self.last_id is None else "last"
        output_exprs = {
            self.column: F.coalesce(
                quote(self.column), "_given", F.lit(self.last_value)
            ),
            "donor_id": F.when(is_missing, F.coalesce("_donor", F.lit(self.last_id))),
            "origin": F.when(~is_missing, "own")
            .when(is_matched, self.by_key.keys[0])
            .otherwise(fallback_origin),
        }
        return joined_df.withColumns(output_exprs).drop("_donor", "_given")
