"""Test helpers for comparing tables and querying a directory of Parquet tables with DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def read_frame(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def collect_tuples(df: DataFrame, *sort_cols: str) -> list[tuple]:
    return [
        tuple(row) for row in (df.orderBy(*sort_cols) if sort_cols else df).collect()
    ]


def close(expected: object, rel: float = 1e-7, abs: float = 1e-12) -> object:
    """Wrap a float in ``pytest.approx``. Return other values, such as None, unchanged for exact comparison."""
    return (
        pytest.approx(expected, rel=rel, abs=abs)
        if isinstance(expected, float)
        else expected
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_schemas(df: DataFrame) -> list[dict[str, str]]:
    """Return a mapping of column names to types for each shuffle in the physical plan."""

    def iter_shuffle_schemas(node) -> Iterator[dict[str, str]]:
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        if node.nodeName() == "Exchange":
            yield {
                field.name(): field.dataType().catalogString()
                for field in node.schema().fields()
            }
        for child_index in range(node.children().size()):
            yield from iter_shuffle_schemas(node.children().apply(child_index))

    return list(iter_shuffle_schemas(df._jdf.queryExecution().executedPlan()))


def _as_arrow(table: DataFrame | pd.DataFrame | pa.Table) -> pa.Table:
    if isinstance(table, pd.DataFrame):
        return pa.Table.from_pandas(table, preserve_index=False)
    return table.toArrow() if isinstance(table, DataFrame) else table


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    if a is not None and b is not None and float in (type(a), type(b)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 1000)
    return a == b


def assert_same_rows(actual, expected, tolerance: float = 1e-7) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order. NaN matches neither NaN nor null."""
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            sortable_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        mismatches = {
            col: (actual_row[col], expected_row[col])
            for col in actual_row
            if not _is_close(actual_row[col], expected_row[col], tolerance)
        }
        assert not mismatches, f"(actual, expected) {mismatches} in {actual_row}"
