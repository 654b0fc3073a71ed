"""DataFrame helpers for reading documents and joining results back while preserving the caller's other columns.

Operators that compare documents share these rules:

* A document is identified by its id and text. Duplicate rows count as one document and all get the same result.
* Rows with the same id but different texts are separate documents that tie in rank.
* A null id sorts last, and a null text is treated as empty.
* An added column replaces an existing column of the same name. All other columns pass through, regardless of name.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabwright.functions.sql import quote, quote_all
from tabwright.llm.arrays import iter_slices_by_size
from tabwright.operators.tasks import to_numpy

DOCUMENT_KEY = ("doc_id", "version")
NULL_ID_SENTINEL = 2**63 - 1
WHITE_SPACE = r"\x20\x09-\x0D"

_MAX_CHUNK_ELEMENTS = 1 << 20


def column(name: str) -> Column:
    return F.col(quote(name))


def text_or_empty(name: str) -> Column:
    return F.coalesce(column(name).cast("string"), F.lit(""))


def digest(value: Column | str) -> Column:
    """Return the first 128 bits of the SHA-256 hash, used in place of values that are too large to shuffle."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` for a ``select`` so the optimizer cannot inline it into later filters and projections."""
    return F.explode(F.array(value))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it in a loop."""
    return F.transform(F.array(value), func)[0]


def build_document_key(id_col: str, text_col: str) -> dict[str, Column]:
    return {
        "doc_id": F.coalesce(column(id_col).cast("long"), F.lit(NULL_ID_SENTINEL)),
        "version": F.xxhash64(text_or_empty(text_col)),
    }


def select_keyed_texts(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Select the non-null columns ``doc_id``, ``version`` and ``text``, plus any ``extra_cols``."""
    key = [
        value.alias(name)
        for name, value in build_document_key(id_col, text_col).items()
    ]
    return docs.select(*key, text_or_empty(text_col).alias("text"), *extra_cols)


def make_temp_column_name() -> str:
    """Return a unique column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def _join_on_key(
    df: DataFrame, key: Mapping[str, Column], results: DataFrame, how: str
) -> DataFrame:
    temp_names = {name: make_temp_column_name() for name in key}
    keyed = df.withColumns({temp_names[name]: value for name, value in key.items()})
    return keyed.join(
        results.withColumnsRenamed(temp_names), list(temp_names.values()), how
    ).drop(*temp_names.values())


def left_join_results(
    df: DataFrame,
    key: Mapping[str, Column],
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add columns to ``df`` by left joining ``results``, which must have at most one row per ``key``.

    ``build_columns`` receives the matching row of ``results`` as a struct, or null if there is no match.
    """
    result_col = make_temp_column_name()
    packed = results.select(
        *key, F.struct(*results.drop(*key).columns).alias(result_col)
    )
    return (
        _join_on_key(df, key, packed, "left")
        .withColumns(build_columns(F.col(result_col)))
        .drop(result_col)
    )


def anti_join_results(
    df: DataFrame, key: Mapping[str, Column], results: DataFrame
) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is not in ``results``."""
    return _join_on_key(df, key, results.select(*key), "left_anti")


def add_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence[object]],
    added_ddl: str,
) -> DataFrame:
    """Add the columns declared in ``added_ddl`` by applying ``compute`` to the strings or arrays in ``source``.

    ``compute`` receives chunks of about a million characters or elements, regardless of Spark's batch size.
    """
    added_schema = StructType.fromDDL(added_ddl)
    arrow_types = to_arrow_schema(added_schema).types
    passthrough_cols = df.drop(*added_schema.names).columns
    inputs = df.select(source, *quote_all(passthrough_cols)).toDF(
        *(f"_{i}" for i in range(len(passthrough_cols) + 1))
    )
    schema = StructType(inputs.schema.fields[1:] + added_schema.fields)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length_func = (
                pc.list_value_length
                if pa.types.is_nested(batch[0].type)
                else pc.binary_length
            )
            for chunk in iter_slices_by_size(
                to_numpy(pc.fill_null(length_func(batch[0]), 0)), _MAX_CHUNK_ELEMENTS
            ):
                values, *passthrough_arrays = batch[chunk].columns
                computed = [
                    pa.array(result, dtype)
                    for result, dtype in zip(compute(values), arrow_types, strict=True)
                ]
                yield pa.record_batch([*passthrough_arrays, *computed], schema.names)

    return inputs.mapInArrow(process_batches, schema).toDF(
        *passthrough_cols, *added_schema.names
    )
