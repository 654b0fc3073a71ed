"""Exact per-group statistics, including quantiles, for groups of any size.

Rows are first aggregated into *cells*: each distinct value in a group with its row count. A cumulative count over
the cells, which splits skewed groups across tasks, locates the quantiles, and one final aggregation computes all
statistics. Spark's built-in ``percentile`` is avoided because it holds all of a group's values in memory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tabwright.functions.sql import literal, quote, quote_all, snap_to_zero
from tabwright.functions.statistics import (
    QUANTILES,
    ROW_STATS,
    kurtosis,
    stat_column_name,
)
from tabwright.operators.ordering import add_running_totals
from tabwright.operators.profiling import approx_distinct_sql
from tabwright.operators.reshape import (
    COLUMN_INDEX,
    aggregate,
    melt_numbers,
    nan_to_null,
    with_columns,
)
from tabwright.sources.workspace import checkpoint_with_metrics

# Aggregates over the cells of one group and column: n is a value's row count and d its deviation from the mean.
_AGGREGATES = {
    "count": "coalesce(sum(n) {own}, 0)",
    "nunique": "count(1) {own}",
    "min": "min(value) {own}",
    "max": "max(value) {own}",
    "sum": "coalesce(sum(n * value) {own}, 0D)",
    "m2": "sum(n * d * d) {own}",
    "m3": "sum(n * d * d * d) {own}",
    "m4": "sum(n * d * d * d * d) {own}",
    "any": "coalesce(any(value != 0) {own}, false)",
    "all": "coalesce(every(value != 0) {own}, true)",
    "size": "sum(n_rows) {with_gaps}",
    "first": "min_by(value, first_id) {own}",
    "last": "max_by(value, last_id) {own}",
    "idxmin": "min_by(first_id, value) {own}",
    "idxmax": "max_by(first_id, value) {own}",
}
_FORMULAS = {
    "mean": "IF({min} = {max}, {min}, try_divide({sum}, {count}))",
    "var": "IF({count} < 2, NULL, IF({min} = {max}, 0D, try_divide({m2}, {count} - 1)))",
    "std": "sqrt({var})",
    "skew": "IF({count} < 3, NULL, IF({min} = {max}, 0D, "
    + snap_to_zero(
        "try_divide({count} * sqrt({count} - 1) * {m3}, ({count} - 2) * pow({m2}, 1.5D))"
    )
    + "))",
    "sem": "sqrt(try_divide({var}, {count}))",
    "kurt": kurtosis("{count}", "{m2}", "{m4}", "{min} = {max}"),
}


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any grouping key."""
    return nan_to_null(df, keys).filter(
        " AND ".join(f"{key} IS NOT NULL" for key in quote_all(keys))
    )


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    requested_stats: Sequence[tuple[int, str]],
    row_id: str | None = None,
) -> DataFrame:
    """Return one row per group with a column for each requested ``(index into columns, statistic)``."""
    stat_names = {stat for _, stat in requested_stats}
    id_exprs = quote_all(keys)
    agg_exprs = {"n": "count(value)"}
    if "size" in stat_names:
        agg_exprs["n_rows"] = "count(1)"
    if stat_names & ROW_STATS:
        if row_id is None:
            raise ValueError(f"{sorted(stat_names & ROW_STATS)} need a row id")
        id_exprs.append(f"{quote(row_id)} AS _id")
        agg_exprs |= {"first_id": "min(_id)", "last_id": "max(_id)"}
    cells_df = aggregate(
        melt_numbers(df, columns, *id_exprs), [*keys, COLUMN_INDEX, "value"], agg_exprs
    )
    stats_df = summarize_cells(cells_df, keys, requested_stats)
    dtypes = dict(df.dtypes)
    cast_exprs = {
        stat_column_name(
            i, s
        ): f"CAST({stat_column_name(i, s)} AS {dtypes[columns[i]]})"
        for i, s in requested_stats
        if s in ("first", "last")
    }
    return with_columns(stats_df, cast_exprs)


def summarize_cells(
    cells_df: DataFrame,
    keys: Sequence[str],
    requested_stats: Sequence[tuple[int, str]],
    extra_aggs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Like ``summarize``, from cells ``(keys..., _column, value, n)``. A cell with n = 0 only keeps its group in the output."""
    cells_df, (n_cells,) = checkpoint_with_metrics(cells_df, "count(1)")
    cumulative_df = add_running_totals(
        cells_df,
        ["value"],
        {"n": "n", "sum": "n * value"},
        [*keys, COLUMN_INDEX],
        n_cells,
    )
    centred_df = with_columns(
        cumulative_df, {"d": "value - try_divide(sum_total, n_total)"}
    )
    stat_exprs = {
        column_index: _statistic_exprs(column_index)
        for column_index, _ in requested_stats
    }
    return aggregate(
        centred_df,
        keys,
        {stat_column_name(i, stat): stat_exprs[i][stat] for i, stat in requested_stats}
        | dict(extra_aggs or {}),
    )


def _statistic_exprs(column_index: int) -> dict[str, str]:
    predicate = f"{COLUMN_INDEX} = {column_index} AND n > 0"
    filters = {
        "own": f"FILTER (WHERE {predicate})",
        "with_gaps": f"FILTER (WHERE {COLUMN_INDEX} = {column_index})",
    }
    exprs = {name: template.format(**filters) for name, template in _AGGREGATES.items()}
    for name, template in _FORMULAS.items():
        exprs[name] = template.format(**exprs)
    for name, quantile in QUANTILES.items():
        lower, upper = (
            f"max(value) FILTER (WHERE {predicate} AND n_before <= {round_func}({literal(quantile)} * (n_total - 1)))"
            for round_func in ("floor", "ceil")
        )
        exprs[name] = (
            f"{lower} + {literal(quantile)} * ({exprs['count']} - 1) % 1 * ({upper} - {lower})"
        )
    return exprs


def estimate_summaries(
    df: DataFrame,
    keys: Sequence[str],
    numeric_columns: Sequence[str],
    distinct_columns: Sequence[str],
    accuracy: int = 1000,
) -> DataFrame:
    """Approximate the quartiles of ``numeric_columns`` and the distinct counts of ``distinct_columns`` per group.

    Uses one pass and one small shuffle. A quartile's rank error is at most about ``1 / accuracy`` of the group's rows.
    """
    agg_exprs = {}
    for column in numeric_columns:
        sketch = f"percentile_approx({quote(column)}, {literal(list(QUANTILES.values()))}, {accuracy})"
        agg_exprs[f"{column}_count"] = f"count({quote(column)})"
        agg_exprs |= {
            f"{column}_{name}": f"{sketch}[{i}]" for i, name in enumerate(QUANTILES)
        }
    agg_exprs |= {
        f"{column}_nunique": approx_distinct_sql(quote(column))
        for column in distinct_columns
    }
    return aggregate(drop_null_keys(nan_to_null(df), keys), keys, agg_exprs)
