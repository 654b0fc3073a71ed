"""Schemas for the passenger, model and search tables, and Parquet readers and writers."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.sql import literal, quote
from tabwright.sources import files

FEATURES = tuple(f"f{number:02d}" for number in range(1, 64))

_WIDE_PROJECTION_THRESHOLD = 48

_PASSENGER_FIELDS = (
    "pclass int, full_name string, sex string, age double, sibsp int, parch int, "
    "ticket string, fare double, cabin string, embarked string"
)
_TRIAL_FIELDS = (
    "epoch int, reg_lambda double, gamma double, cover double, learning_rate double, quantiles int, "
    "tree_height int, feature_ratio double, sample_ratio double, "
    "time_s double, confusion string, acc double, pre double, spe double, f1 double"
)

SCHEMAS = {
    "passengers_train": f"passenger_id bigint, survived int, {_PASSENGER_FIELDS}",
    "passengers_test": f"passenger_id bigint, {_PASSENGER_FIELDS}",
    "manifest_lines": "file_id bigint, line_no int, exported_at timestamp, raw_line string",
    "feature_rows": "row_id bigint, survived int, "
    + ", ".join(f"{name} double" for name in FEATURES),
    "forest_nodes": "model_id bigint, tree_no int, node_no int, feature string, split_value double, log_odds double",
    "submissions": "passenger_id bigint, entrant string, guess int, sent_at timestamp",
    "search_grids": "search_id bigint, param_name string, param_value double",
    "trial_log": f"trial_id bigint, search_id bigint, logged_at timestamp, {_TRIAL_FIELDS}",
    "stopped_search": _TRIAL_FIELDS,
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Passenger CSV header names that differ from their column names by more than case and underscores.
HEADER_ALIASES = {"full_name": "Name"}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that validate its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The file source accepts only directories and globs, so use a glob that matches just this file.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    # By default the source skips files over a week older than the newest one, but late files must be processed.
    return reader.option("maxFileAge", "36500d").parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, name), SCHEMAS[name])


def write_table(rows: DataFrame, path: str, **note: Any) -> DataFrame:
    """Overwrite ``path`` with ``rows`` as Parquet, store ``note`` as metadata, and return the written table."""
    with files.replacing(
        _disable_wide_projection_codegen(rows), path, **note
    ) as writer:
        writer.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_bucketed(rows: DataFrame, path: str, key: str, n_buckets: int) -> DataFrame:
    """Like ``write_table``, but bucket and sort by ``key``. Identically bucketed tables join without a shuffle."""
    schema_ddl = ", ".join(f"{quote(name)} {dtype}" for name, dtype in rows.dtypes)
    with (
        files.replacing(
            _disable_wide_projection_codegen(rows),
            path,
            columns=schema_ddl,
            key=key,
            n_buckets=n_buckets,
        ) as writer,
        _temporary_table_name(rows.sparkSession) as name,
    ):
        writer.option("path", files.qualify_path(rows.sparkSession, path))
        writer.bucketBy(n_buckets, key).sortBy(key).saveAsTable(name, "parquet")
        return rows.sparkSession.table(name)


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_bucketed`` in any session, restoring its bucketing metadata."""
    metadata = files.read_completion_marker(spark, path)
    key = quote(metadata["key"])
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({metadata['columns']}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) "
            f"INTO {metadata['n_buckets']} BUCKETS LOCATION {literal(files.qualify_path(spark, path))}"
        )
        return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary name for an external table, and drop the table on exit while keeping its files.

    Bucketing can only be declared on a catalog table.
    """
    name = f"tabwright_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _disable_wide_projection_codegen(rows: DataFrame) -> DataFrame:
    """Exclude a wide final projection from whole-stage code generation without changing the data.

    When fused into one method, several dozen columns exceed the JVM's 8,000-byte JIT compilation limit, which halves
    write speed. A projection containing a lambda is generated separately and split into small methods.
    """
    if len(rows.columns) < _WIDE_PROJECTION_THRESHOLD:
        return rows
    first_column = rows.columns[0]
    return rows.withColumn(
        first_column,
        F.expr(f"transform(array({quote(first_column)}), same -> same)[0]"),
    )
