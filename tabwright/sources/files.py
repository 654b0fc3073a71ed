"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Custom completion marker, since clusters may disable Spark's _SUCCESS file. Readers ignore it.
_COMPLETE = "_COMPLETE"
_SPARK_OUTPUT_PATTERN = re.compile(rf"part-\d+-.*|_SUCCESS|_temporary|{_COMPLETE}")


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes, or 0 if it does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if file_system.exists(hadoop_path)
        else 0
    )


def mark_complete(spark: SparkSession, path: str, **note: Any) -> None:
    """Write a completion marker for the table at ``path``, storing ``note`` in it as JSON metadata."""
    write_text(spark, f"{path}/{_COMPLETE}", json.dumps(note))


def read_completion_marker(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Return the metadata written by ``mark_complete``, or None if the table is incomplete."""
    return json.loads(read_text(spark, f"{path}/{_COMPLETE}") or "null")


def is_complete(spark: SparkSession, path: str) -> bool:
    return read_completion_marker(spark, path) is not None


def _contains_only_spark_output(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path) or is_complete(spark, path):
        return True
    return all(
        _SPARK_OUTPUT_PATTERN.fullmatch(entry.getPath().getName())
        for entry in file_system.listStatus(hadoop_path)
    )


@contextmanager
def replacing(rows: DataFrame, path: str, **note: Any) -> Iterator[DataFrameWriter]:
    """Yield an overwrite-mode writer, then mark ``path`` complete. Raise if it contains anything but Spark output."""
    if not _contains_only_spark_output(rows.sparkSession, path):
        raise FileExistsError(
            f"{path} holds something other than earlier output; choose another folder"
        )
    yield rows.write.mode("overwrite")
    mark_complete(rows.sparkSession, path, **note)


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a short hash of the paths, file counts, sizes and modification times, used to detect changed input."""
    path_stats = []
    for path in paths:
        file_system, hadoop_path = _resolve(spark, path)
        summary = file_system.getContentSummary(hadoop_path)
        status = file_system.getFileStatus(hadoop_path)
        path_stats.append(
            (
                path,
                summary.getFileCount(),
                summary.getLength(),
                status.getModificationTime(),
            )
        )
    return hashlib.sha256(repr(path_stats).encode()).hexdigest()[:16]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
