"""Helpers for the few operators that process Arrow batches with NumPy."""

from __future__ import annotations

import sys
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from tabwright.functions.sql import array, quote


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a NumPy array. Nulls in a floating-point column become NaN."""
    return column.to_numpy(zero_copy_only=False)


def numeric_array_sql(columns: Iterable[str]) -> str:
    """Return SQL that packs numeric columns into one array, which Spark converts to Arrow several times faster."""
    return (
        f"CAST({array(f'DOUBLE({quote(name)})' for name in columns)} AS array<double>)"
    )


def to_matrix(arrays: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length arrays to a matrix with one contiguous row per array position."""
    values = to_numpy(pc.list_flatten(arrays))
    return np.ascontiguousarray(
        values.reshape(len(arrays), len(values) // max(len(arrays), 1)).T
    )


register_module_by_value(__name__)
