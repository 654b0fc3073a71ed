"""Equal-width binning for feature discretization and histograms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.sql import literal, quote
from tabwright.operators.base import Learned, Learner
from tabwright.operators.reshape import COLUMN_INDEX, melt_numbers, with_columns
from tabwright.sources.workspace import create_local_dataframe

Range = tuple[float, float]


def compute_value_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, Range | None]:
    """Return the (min, max) of each column, or None if all its values are missing."""
    values = [f"nanvl(DOUBLE({quote(column)}), NULL)" for column in columns]
    bounds = (
        df.selectExpr(
            *(f"array(min({value}), max({value}))" for value in values)
        ).first()
        if values
        else []
    )
    return {
        column: None if low is None else (low, high)
        for column, (low, high) in zip(columns, bounds)
    }


def _compute_inner_edges(low: float, high: float, bins: int) -> list[float]:
    return [low + i * (high - low) / bins for i in range(1, bins)]


def _bin_index_sql(value: str, comparison: str, edges: Sequence[float]) -> str:
    return " + ".join(
        ["0", *(f"INT({value} {comparison} {literal(edge)})" for edge in edges)]
    )


@dataclass(eq=False)
class EqualWidthBinner(Learner):
    """Fits right-closed, equal-width bins between each column's training minimum and maximum.

    Values map to zero-based bin indices. Missing values and values outside the fitted range map to ``missing_code``.
    A constant column is assigned to the middle bin.
    """

    columns: Sequence[str]
    bins: int = 5
    missing_code: int | None = None

    def _fit(self, dataset: DataFrame) -> EqualWidthBinnerModel:
        return EqualWidthBinnerModel(
            compute_value_ranges(dataset, self.columns), self.bins, self.missing_code
        )


@dataclass(eq=False)
class EqualWidthBinnerModel(Learned):
    ranges: Mapping[str, Range | None]
    bins: int
    missing_code: int | None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_columns(
            dataset, {column: self._code(column) for column in self.ranges}
        )

    def _code(self, column: str) -> str:
        value = quote(column)
        missing = f"INT({literal(self.missing_code)})"
        if self.ranges[column] is None:
            return missing
        low, high = self.ranges[column]
        bin_index = (
            (self.bins - 1) // 2
            if low == high
            else _bin_index_sql(value, ">", _compute_inner_edges(low, high, self.bins))
        )
        return f"IF({value} >= {literal(low)} AND {value} <= {literal(high)}, {bin_index}, {missing})"


def compute_histogram(
    df: DataFrame, columns: Sequence[str], value_range: Range | None, bins: int = 10
) -> DataFrame:
    """Compute a histogram per column (``series``) using shared left-closed bins; the last bin includes both edges.

    Empty bins have a count of 0. A zero-width ``value_range`` is padded by 0.5 on each side, and None returns no rows.
    """
    schema = f"{COLUMN_INDEX} int, series string, bin int, lower_edge double, upper_edge double"
    if value_range is None:
        return create_local_dataframe(
            df.sparkSession, [], f"{schema}, n_rows bigint"
        ).drop(COLUMN_INDEX)
    low, high = (
        value_range
        if value_range[0] < value_range[1]
        else (value_range[0] - 0.5, value_range[1] + 0.5)
    )
    edges = [low, *_compute_inner_edges(low, high, bins), high]
    bin_rows = [
        (i, name, b, edges[b], edges[b + 1])
        for i, name in enumerate(columns)
        for b in range(bins)
    ]
    in_range_df = melt_numbers(df, columns).filter(
        f"value >= {literal(low)} AND value <= {literal(high)}"
    )
    counts = (
        in_range_df.selectExpr(
            COLUMN_INDEX, f"{_bin_index_sql('value', '>=', edges[1:-1])} AS bin"
        )
        .groupBy(COLUMN_INDEX, "bin")
        .count()
    )
    histogram = create_local_dataframe(df.sparkSession, bin_rows, schema).join(
        F.broadcast(counts), [COLUMN_INDEX, "bin"], "left"
    )
    return histogram.selectExpr(
        "series", "bin", "lower_edge", "upper_edge", "coalesce(count, 0) AS n_rows"
    )
