"""Ordered scans that never send a whole table, or a whole hot key, to a single task.

Rows are range-partitioned into slices using sampled bounds. A window function runs within each slice, and a small
offset table holds the totals of the preceding slices. The bounds are constants in the query plan, so a retried task
assigns every row to the same slice, and the sample only affects load balance, never results.

A sort order is a list of SQL expressions, each ascending with nulls first; see ``descending`` for the reverse.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from tabwright.functions.sql import quote, quote_all, struct
from tabwright.operators.reshape import aggregate, with_columns
from tabwright.session import get_max_group_rows, get_shuffle_partitions
from tabwright.sources.workspace import checkpoint, constant_array

SLICE_COL = "_slice"
# Slice id for groups that are small enough not to be split.
UNSLICED = -1

MAX_SLICES = 1 << 15
ROWS_PER_SLICE = 500_000
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 24


def descending(rows: DataFrame, column: str) -> list[str]:
    """Return SQL expressions that sort a numeric column in descending order, nulls last."""
    dtype = rows.schema[column].dataType
    name = quote(column)
    if not isinstance(dtype, NumericType):
        raise TypeError(f"cannot order by {column} descending: it is not numeric")
    return [
        f"({name} IS NULL)",
        f"~{name}" if isinstance(dtype, IntegralType) else f"-{name}",
    ]


def assign_range_slices(
    rows: DataFrame,
    order: Sequence[str],
    keys: Sequence[str] = (),
    n_rows: int | None = None,
) -> tuple[DataFrame, bool]:
    """Add ``_slice``, which is non-decreasing along ``order`` within a group. Also return whether any group was split.

    Without ``keys`` the table is a single group. Split groups yield fewer than ``2 * MAX_SLICES`` (group, slice)
    pairs in total, which bounds the size of any table with one row per pair.
    """
    n_rows = rows.count() if n_rows is None else n_rows
    # Identify groups by hash, which is faster to compare than the keys. Colliding groups merely share bounds.
    group_hash = f"xxhash64({', '.join(quote_all(keys))})" if keys else "0L"
    keyed_df = with_columns(rows, {"_place": struct([group_hash, *order])})
    bounds = _sample_bounds(
        keyed_df,
        n_rows,
        smallest_cut=get_max_group_rows(rows.sparkSession) if keys else 0,
    )
    if not len(bounds):
        return with_columns(rows, {SLICE_COL: str(UNSLICED)}), False

    bounds_array = constant_array(rows.sparkSession, bounds)

    def get_bound(offset: int) -> Column:
        return F.get(bounds_array, F.expr(f"{SLICE_COL} + {offset}"))

    sliced_df = keyed_df.withColumn(SLICE_COL, F.lit(0))
    for step in (1 << bit for bit in reversed(range(len(bounds).bit_length()))):
        # One step of a binary search for the number of bounds below the row's sort key.
        next_slice = F.when(
            get_bound(step - 1) < keyed_df["_place"], F.expr(f"{SLICE_COL} + {step}")
        )
        sliced_df = sliced_df.withColumn(SLICE_COL, F.coalesce(next_slice, SLICE_COL))
    sliced_df = sliced_df.withColumn("_enclosing", F.array(get_bound(-1), get_bound(0)))
    # The explode blocks predicate pushdown: a slice filter pushed into the search would double in size at each step.
    slice_expr = f"explode(array(IF(array_contains(_enclosing.f0, _place.f0), {SLICE_COL}, {UNSLICED}))) AS {SLICE_COL}"
    return sliced_df.selectExpr(*quote_all(rows.columns), slice_expr), True


def assign_bounded_slices(
    rows: DataFrame, order: Sequence[str], keys: Sequence[str], n_rows: int
) -> tuple[DataFrame, bool]:
    """Like ``assign_range_slices``, but bound the slice size at any table size, for operations that cannot spill.

    When ``MAX_SLICES`` slices are not enough, each slice is subdivided by row number.
    """
    sliced_df, is_sliced = assign_range_slices(rows, order, keys, n_rows)
    if n_rows <= MAX_SLICES * ROWS_PER_SLICE:
        return sliced_df, is_sliced
    subslice_expr = f"(sum(1L) OVER ({window([*keys, SLICE_COL], order)} ROWS UNBOUNDED PRECEDING) - 1) div {ROWS_PER_SLICE}"
    slice_expr = (
        f"INT(greatest({SLICE_COL}, 0) * {(1 << 31) // MAX_SLICES} + {subslice_expr})"
    )
    return checkpoint(with_columns(sliced_df, {SLICE_COL: slice_expr})), True


def _sample_bounds(keyed_df: DataFrame, n_rows: int, smallest_cut: int) -> pa.Array:
    """Sample evenly spaced range bounds for groups larger than both one slice and ``smallest_cut`` rows."""
    if n_rows <= smallest_cut:
        return pa.array([])
    n_slices = min(
        MAX_SLICES,
        max(
            _SLICES_PER_TASK * get_shuffle_partitions(keyed_df.sparkSession),
            n_rows // ROWS_PER_SLICE,
        ),
    )
    target_size = n_slices * _SAMPLES_PER_SLICE
    fraction = min(1.0, target_size / n_rows)
    sample_df = (
        keyed_df.sample(fraction, seed=0)
        .select("_place")
        .orderBy("_place")
        .limit(2 * target_size)
    )
    sample = sample_df.toArrow()["_place"].combine_chunks()
    _, group_idx, group_counts = np.unique(
        sample.field("f0"), return_inverse=True, return_counts=True
    )
    step = max(1, -(-len(sample) // n_slices))
    candidate_idx = np.arange(step - 1, len(sample) - 1, step)
    return sample.take(
        candidate_idx[
            group_counts[group_idx[candidate_idx]] > max(step, smallest_cut * fraction)
        ]
    )


def add_running_totals(
    rows: DataFrame,
    order: Sequence[str],
    measures: Mapping[str, str],
    keys: Sequence[str] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """For each SQL measure add ``{name}_before``, its sum over the group's preceding rows, and ``{name}_total``."""
    sliced_df, is_sliced = assign_range_slices(rows, order, keys, n_rows)
    local_sums_df = with_columns(
        sliced_df, _window_sum_exprs(measures, [*keys, SLICE_COL], order)
    )
    if not is_sliced:
        return local_sums_df.drop(SLICE_COL)

    join_key = struct(quote_all([*keys, SLICE_COL]))
    slice_totals_df = aggregate(
        sliced_df.filter(f"{SLICE_COL} != {UNSLICED}"),
        [*keys, SLICE_COL],
        {f"_{name}_sum": f"sum({sql})" for name, sql in measures.items()},
    )
    offset_exprs = _window_sum_exprs(
        {f"_{name}_carry": f"_{name}_sum" for name in measures}, keys, [SLICE_COL]
    )
    offsets_df = slice_totals_df.selectExpr(
        f"{join_key} AS _piece",
        *(f"{sql} AS {name}" for name, sql in offset_exprs.items()),
    )
    output_exprs = []
    for name in measures:
        output_exprs.append(
            f"{name}_before + coalesce(_{name}_carry_before, 0) AS {name}_before"
        )
        output_exprs.append(
            f"coalesce(_{name}_carry_total, {name}_total) AS {name}_total"
        )
    joined_df = local_sums_df.join(
        F.broadcast(offsets_df), F.expr(f"{join_key} = _piece"), "left"
    )
    return joined_df.selectExpr(*quote_all(rows.columns), *output_exprs)


def window(keys: Sequence[str], order: Sequence[str]) -> str:
    """Build the PARTITION BY and ORDER BY clauses of a SQL window."""
    partition = f"PARTITION BY {', '.join(quote_all(keys))} " if keys else ""
    return f"{partition}ORDER BY {', '.join(order)}"


def _window_sum_exprs(
    measures: Mapping[str, str], keys: Sequence[str], order: Sequence[str]
) -> dict[str, str]:
    frame = f"{window(keys, order)} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    sums = {}
    for name, sql in measures.items():
        sums[f"{name}_before"] = f"coalesce(sum({sql}) OVER ({frame} 1 PRECEDING), 0)"
        sums[f"{name}_total"] = f"sum({sql}) OVER ({frame} UNBOUNDED FOLLOWING)"
    return sums
