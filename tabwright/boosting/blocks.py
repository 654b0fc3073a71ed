"""Columnar block storage for training data: each DataFrame row packs the columns of thousands of training rows.

Boosting scans the same rows once per tree level. Packing them once, with each feature encoded against a sorted
dictionary, lets later passes skip the row-to-Arrow conversion and read far fewer bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructType

from tabwright.boosting.forest import ALL_ROWS, RowSelector
from tabwright.functions.sql import literal, quote
from tabwright.operators.reshape import with_columns
from tabwright.operators.tasks import (
    numeric_array_sql,
    register_module_by_value,
    to_matrix,
    to_numpy,
)
from tabwright.session import get_parallelism, setting
from tabwright.sources.workspace import checkpoint, checkpoint_with_metrics

# Each feature stores its distinct values in the block, plus a one- or two-byte dictionary code per row or group.
FEATURE_COLUMNS = "n_rows int, levels array<array<double>>, codes array<binary>, derived array<string>, groups binary"

# Approximate cap on cells per task. Extra tasks are added to use idle cores, provided each still reads enough data.
CELLS_PER_TASK = 1 << 25
_MIN_CELLS_READ = 1 << 19

_MAX_BLOCK_ROWS = (1 << 16) - 1
_MAX_BLOCK_CELLS = 1 << 22
_MAX_DERIVED_CELLS = 1 << 24
_PART_CELLS = 1 << 19
_BATCH_BYTES = 1 << 21

register_module_by_value(__name__)


class DerivedFeatures(NamedTuple):
    """Features that depend only on a few ``keys``, given as a mapping of name to SQL expression.

    ``add`` appends the feature columns in ``names`` to a DataFrame that contains the key columns.
    """

    names: Sequence[str]
    keys: Mapping[str, str]
    add: Callable[[DataFrame], DataFrame]


class FeatureBlock(NamedTuple):
    """Dictionary-encoded features of one block. ``levels`` are ascending; missing values get the code past their end.

    ``groups`` assigns each row a group ID by key. The ``derived`` features store one code per group, not per row.
    """

    n_rows: int
    levels: Mapping[str, np.ndarray]
    codes: Mapping[str, np.ndarray]
    derived: frozenset[str] = frozenset()
    groups: np.ndarray = np.zeros(0, np.uint16)

    @classmethod
    def of(cls, row: pa.StructScalar, features: Sequence[str]) -> FeatureBlock:
        """Return a view over a row that stores the given features in ``FEATURE_COLUMNS``."""
        levels = {
            name: vector(values) for name, values in zip(features, row["levels"].values)
        }
        buffers = zip(features, row["codes"].values)
        codes = {
            name: np.frombuffer(data.as_buffer(), _get_code_dtype(levels[name]))
            for name, data in buffers
        }
        groups = np.frombuffer(row["groups"].as_buffer(), np.uint16)
        return cls(
            row["n_rows"].as_py(),
            levels,
            codes,
            frozenset(row["derived"].as_py()),
            groups,
        )

    def columns(self) -> dict[str, pa.Array]:
        """Serialize the block to a single row of ``FEATURE_COLUMNS``."""
        offsets = np.cumsum([0, *map(len, self.levels.values())], dtype=np.int32)
        levels = pa.ListArray.from_arrays(
            offsets, np.concatenate([np.zeros(0), *self.levels.values()])
        )
        return {
            "n_rows": pa.array([self.n_rows], pa.int32()),
            "levels": pa.ListArray.from_arrays([0, len(levels)], levels),
            "codes": pa.array(
                [[codes.tobytes() for codes in self.codes.values()]],
                pa.list_(pa.binary()),
            ),
            "derived": pa.array([sorted(self.derived)], pa.list_(pa.string())),
            "groups": pa.array([self.groups.tobytes()], pa.binary()),
        }

    def goes_left(
        self, feature: str, split_value: float, rows: RowSelector = ALL_ROWS
    ) -> np.ndarray:
        codes = self.codes[feature]
        split_code = int(self.levels[feature].searchsorted(split_value, "right"))
        return (
            codes.take(self.groups[rows]) if feature in self.derived else codes[rows]
        ) < split_code

    def subset(self, rows: np.ndarray, features: Iterable[str]) -> FeatureBlock:
        codes = {
            name: (
                self.codes[name]
                if name in self.derived
                else self.codes[name].take(rows)
            )
            for name in features
        }
        derived = self.derived.intersection(codes)
        groups = self.groups.take(rows) if derived else self.groups[:0]
        return FeatureBlock(
            len(rows),
            {name: self.levels[name] for name in codes},
            codes,
            derived,
            groups,
        )


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches at a few megabytes, so Python does not receive most of a partition at once."""
    return setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES)
    )


def block_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def vector(values: pa.ListScalar) -> np.ndarray:
    return to_numpy(values.values)


def bitmap_to_indices(bitmap: pa.BinaryScalar) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap.as_buffer(), np.uint8)))


def pack(
    rows: DataFrame,
    features: Sequence[str],
    vectors: Mapping[str, str],
    share_read: float = 1.0,
    derived: DerivedFeatures | None = None,
) -> DataFrame:
    """Pack rows into checkpointed blocks, partitioned by ``block`` ID with a partition count based on data size.

    Each SQL expression in ``vectors`` becomes an array column with one element per row, except that a boolean array
    becomes one row bitmap per position. ``share_read`` is the fraction of cells that a pass will read.
    The ``derived`` features are appended after the others and computed once per distinct key in each block.
    """
    n_rows = max(rows.count(), 1)
    width = max(len(features), 1)
    n_derived = len(derived.names) if derived else 0

    def get_task_count(n_cells: int) -> int:
        parallelism = min(
            get_parallelism(rows.sparkSession),
            int(n_cells * share_read) // _MIN_CELLS_READ,
        )
        return max(-(-n_cells // CELLS_PER_TASK), parallelism)

    # In the worst case every row has a distinct key, and the derived features must still fit in the block.
    max_rows = min(
        -(-_MAX_BLOCK_CELLS // width), -(-_MAX_DERIVED_CELLS // max(n_derived, 1))
    )
    block_size = min(
        _MAX_BLOCK_ROWS, max_rows, -(-n_rows // get_task_count(n_rows * width))
    )
    # A raw value uses up to eight times the memory of its code, so encode each block in parts as rows arrive.
    n_parts = min(-(-block_size * width // _PART_CELLS), block_size)
    part_size = min(-(-block_size // n_parts), _MAX_BLOCK_ROWS // n_parts)

    def encode_part(chunk: pa.Table) -> tuple[FeatureBlock, pa.Table]:
        # Copy the vectors: a batch's columns share one buffer, which a view would keep alive.
        return _encode(chunk[0], features), chunk.remove_column(0).take(
            np.arange(len(chunk))
        )

    def pack_block(
        block_index: int, parts: Sequence[tuple[FeatureBlock, pa.Table]]
    ) -> pa.RecordBatch:
        encoded, vector_tables = zip(*parts)
        columns = pa.concat_tables(vector_tables)
        packed = {name: _to_single_row_array(columns[name]) for name in vectors}
        packed |= (
            _group_by_keys(columns["leaders"].combine_chunks()) if n_derived else {}
        )
        return pa.record_batch(
            {"number": [block_index]} | _concat_blocks(encoded).columns() | packed
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Unlike a for loop, map releases each chunk before building the next.
        parts = map(encode_part, _iter_chunks(batches, part_size))
        return map(pack_block, count(), iter(lambda: list(islice(parts, n_parts)), []))

    input_df = rows.selectExpr(numeric_array_sql(features), *vectors.values()).toDF(
        "_features", *vectors
    )
    schema = StructType.fromDDL(f"number long, {FEATURE_COLUMNS}")
    for field in input_df.schema[1:]:
        schema.add(
            field.name,
            ArrayType(
                BinaryType()
                if isinstance(field.dataType, ArrayType)
                else field.dataType
            ),
        )
    if n_derived:
        keys_expr = f"struct({', '.join(f'{sql} AS {quote(name)}' for name, sql in derived.keys.items())})"
        # Cluster equal keys so that each block has few groups. Sorting within partitions avoids a shuffle.
        sorted_df = rows.sortWithinPartitions(F.xxhash64(F.expr(keys_expr)))
        input_df = sorted_df.selectExpr(
            numeric_array_sql(features), *vectors.values(), keys_expr
        ).toDF(*input_df.columns, "leaders")
        schema.add("leaders", ArrayType(input_df.schema["leaders"].dataType))
    # Assign block IDs and repartition after checkpointing, because a retried task may pack its rows differently.
    packed_df = input_df.mapInArrow(pack_partition, schema).withColumn(
        "task", F.spark_partition_id()
    )
    group_count_expr = "coalesce(sum(size(leaders)), 0)" if n_derived else "0"
    with limit_arrow_batch_size(rows.sparkSession):
        checkpointed_df, (blocks_per_task, n_groups) = checkpoint_with_metrics(
            packed_df, "coalesce(max(number), 0) + 1", group_count_expr
        )
    indexed_df = checkpointed_df.withColumn(
        "block", F.expr(f"INT(task * {blocks_per_task} + number)")
    ).drop("task", "number")
    blocks_df = _add_derived_features(indexed_df, derived) if n_derived else indexed_df
    return blocks_df.repartitionById(
        get_task_count(n_rows * width + n_groups * n_derived), F.col("block")
    )


def _group_by_keys(keys: pa.StructArray) -> dict[str, pa.Array]:
    """Group a block's rows by key, returning each row's group ID (``groups``) and each group's keys (``leaders``)."""
    groups = np.zeros(len(keys), np.uint16)
    for key in keys.flatten():
        encoded = key.dictionary_encode(null_encoding="encode")
        composite_codes = pa.array(
            groups.astype(np.int64) * len(encoded.dictionary)
            + to_numpy(encoded.indices)
        )
        groups = to_numpy(composite_codes.dictionary_encode().indices).astype(np.uint16)
    group_keys = keys.take(np.unique(groups, return_index=True)[1])
    return {
        "groups": pa.array([groups.tobytes()]),
        "leaders": pa.ListArray.from_arrays([0, len(group_keys)], group_keys),
    }


def _add_derived_features(blocks_df: DataFrame, derived: DerivedFeatures) -> DataFrame:
    """Append the features derived from each block's group keys (``leaders``) and checkpoint the result."""
    names = derived.names

    def encode_block(table: pa.Table) -> pa.Table:
        columns = _encode(table.sort_by("_group")["_features"], names).columns()
        return pa.table(
            {
                "block": table["_block"][:1],
                "_levels": columns["levels"],
                "_codes": columns["codes"],
            }
        )

    group_keys_df = blocks_df.selectExpr(
        "block AS _block", "posexplode(leaders) AS (_group, _keys)"
    )
    features_df = derived.add(group_keys_df.select("_block", "_group", "_keys.*"))
    by_block = features_df.selectExpr(
        "_block", "_group", f"{numeric_array_sql(names)} AS _features"
    ).groupBy("_block")
    encoded_df = by_block.applyInArrow(
        encode_block, "block int, _levels array<array<double>>, _codes array<binary>"
    )
    column_exprs = {
        "levels": "concat(levels, _levels)",
        "codes": "concat(codes, _codes)",
        "derived": literal(list(names)),
    }
    joined_df = blocks_df.drop("leaders").join(encoded_df.hint("merge"), "block")
    return checkpoint(with_columns(joined_df, column_exprs).drop("_levels", "_codes"))


def _get_code_dtype(levels: np.ndarray) -> np.dtype:
    return np.min_scalar_type(len(levels))


def _iter_chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer is not None else []), batch]
        )
        while len(buffer) >= size:
            yield buffer.slice(0, size)
            buffer = buffer.slice(size)
    if buffer is not None and len(buffer):
        yield buffer


def _encode(arrays: pa.ChunkedArray, features: Sequence[str]) -> FeatureBlock:
    """Dictionary-encode per-row feature arrays into a block, copying out only one feature at a time."""
    levels = {}
    codes = {}
    flat_chunks = [chunk.flatten() for chunk in arrays.chunks]
    for index, feature in enumerate(features):
        values = pa.concat_arrays(
            [
                chunk.take(np.arange(index, len(chunk), len(features)))
                for chunk in flat_chunks
            ]
        )
        encoded = values.dictionary_encode(null_encoding="encode")
        # Adding 0.0 normalizes -0.0. NaN sorts last, so missing values get the code after the last level.
        distinct, rank = np.unique(
            to_numpy(encoded.dictionary) + 0.0, return_inverse=True
        )
        levels[feature] = distinct[~np.isnan(distinct)]
        codes[feature] = rank.astype(_get_code_dtype(levels[feature])).take(
            to_numpy(encoded.indices)
        )
    return FeatureBlock(len(arrays), levels, codes)


def _concat_blocks(parts: Sequence[FeatureBlock]) -> FeatureBlock:
    """Concatenate blocks and merge their dictionaries. The blocks must not have derived features."""
    levels, codes = {}, {}
    for feature in parts[0].levels:
        levels[feature] = merged = np.unique(
            np.concatenate([part.levels[feature] for part in parts])
        )
        ranks = (
            merged.searchsorted(np.r_[part.levels[feature], np.nan]).astype(
                _get_code_dtype(merged)
            )
            for part in parts
        )
        codes[feature] = np.concatenate(
            [rank.take(part.codes[feature]) for rank, part in zip(ranks, parts)]
        )
    return FeatureBlock(sum(part.n_rows for part in parts), levels, codes)


def _to_single_row_array(column: pa.ChunkedArray) -> pa.Array:
    if pa.types.is_list(column.type):
        return pa.array(
            [list(map(bytes, np.packbits(to_matrix(column), axis=1)))],
            pa.list_(pa.binary()),
        )
    return pa.array([to_numpy(column)])
