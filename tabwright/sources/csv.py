"""CSV I/O in the standard dialect: a header row, comma delimiters, doubled inner quotes and empty fields for nulls."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import FractionalType, IntegralType, StructField, StructType

from tabwright.functions.sql import literal, quote, quote_all
from tabwright.operators.reshape import nan_to_null, project, with_columns
from tabwright.sources import files

OK = "ok"
INVALID = "invalid"
MALFORMED = "malformed"

_DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop when adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Matches one field and its trailing comma, starting at the end of the previous match.
# Possessive quantifiers prevent backtracking on long fields.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'
_INTEGER_PATTERN = r"-?[0-9]++"
_DECIMAL_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    line_end: str | None = None,
    splittable: bool = False,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV files, inferring the schema and line separator unless they are given.

    Quoted fields may span lines, so each file is read by a single task. Set ``splittable`` only if there are no
    multiline fields; it allows a large file to be split across tasks.

    Header names are matched to ``schema`` in any order, ignoring case and underscores. ``aliases`` maps columns to
    alternative header names. Missing or extra columns raise an error, as do files with mismatched headers.
    """
    reader = _build_reader(spark, line_end, splittable).option("enforceSchema", False)
    if schema is None:
        return reader.csv(path, inferSchema=True)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    header = reader.csv(path).columns or schema.names
    name_map = {
        _normalize_column_name(alias): name
        for name in schema.names
        for alias in (name, (aliases or {}).get(name, name))
    }
    names = [
        (
            raw_name
            if raw_name in schema.names
            else name_map.get(_normalize_column_name(raw_name))
        )
        for raw_name in header
    ]
    if len(names) != len(schema) or set(names) != set(schema.names):
        raise ValueError(
            f"the header {header} does not name the columns {schema.names}"
        )
    file_schema = StructType(
        [
            StructField(raw_name, schema[name].dataType)
            for raw_name, name in zip(header, names)
        ]
    )
    return project(
        reader.csv(path, file_schema),
        {name: quote(header[names.index(name)]) for name in schema.names},
    )


def _build_reader(
    spark: SparkSession, line_end: str | None, splittable: bool
) -> DataFrameReader:
    reader = spark.read.options(**_DIALECT, multiLine=not splittable, mode="FAILFAST")
    return reader.option("lineSep", line_end) if line_end else reader


def _normalize_column_name(name: str) -> str:
    return name.replace("_", "").lower()


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write one CSV file per partition, overwriting previous output, and return a DataFrame that reads it back.

    The round trip is lossless, except that NaN and empty strings become null.
    """
    with files.replacing(nan_to_null(rows), path) as writer:
        writer.options(**_DIALECT).csv(path, emptyValue="", nullValue="", lineSep="\n")
    return _build_reader(rows.sparkSession, line_end="\n", splittable=False).csv(
        path, rows.schema
    )


def parse_lines(
    lines: DataFrame,
    column: str,
    schema: StructType,
    required: Mapping[str, str] | None = None,
) -> DataFrame:
    """Strictly parse a column of CSV records, adding ``status`` and the columns of ``schema``.

    A record is ``malformed`` if its quoting is broken or it has the wrong number of fields. It is ``invalid`` if
    a number is not in plain decimal notation or does not fit its type, or if a field in ``required`` does not match
    its pattern. The typed columns are null unless the record is ``ok``. Spark's ``from_csv`` cannot make these
    distinctions: it repairs stray quotes and accepts ``+1``, ``1e3`` and ``NaN``.
    """
    n_fields, line_col = len(schema), quote(column)
    fields_df = with_columns(
        lines,
        {
            "_fields": f"regexp_extract_all(concat({line_col}, ','), {literal(_FIELD_PATTERN)}, 1)"
        },
    )
    unquoted_df = with_columns(
        fields_df,
        {"_texts": f"transform(_fields, field -> {_build_unquote_expr('field')})"},
    )
    text_df = with_columns(
        unquoted_df, {f"_text{i}": f"get(_texts, {i})" for i in range(n_fields)}
    )
    typed_df = with_columns(
        text_df,
        {
            f"_value{i}": f"try_cast(_text{i} AS {field.dataType.simpleString()})"
            for i, field in enumerate(schema)
        },
    )

    checks = []
    for i, field in enumerate(schema):
        type_checks = [f"_value{i} IS NOT NULL"]
        if isinstance(field.dataType, IntegralType):
            type_checks.append(_build_full_match_expr(f"_text{i}", _INTEGER_PATTERN))
        elif isinstance(field.dataType, FractionalType):
            type_checks += [
                _build_full_match_expr(f"_text{i}", _DECIMAL_PATTERN),
                f"abs(_value{i}) < DOUBLE('inf')",
            ]
        checks.append(f"(_text{i} IS NULL OR {' AND '.join(type_checks)})")
        if required and field.name in required:
            checks.append(_build_full_match_expr(f"_text{i}", required[field.name]))

    well_formed = (
        f"size(_fields) = {n_fields} AND array_join(_fields, ',') = {line_col}"
    )
    status_expr = f"IF({well_formed}, IF({' AND '.join(checks)}, '{OK}', '{INVALID}'), '{MALFORMED}')"
    value_exprs = [
        f"IF(status = '{OK}', _value{i}, NULL) AS {quote(name)}"
        for i, name in enumerate(schema.names)
    ]
    return with_columns(typed_df, {"status": status_expr}).selectExpr(
        *quote_all(lines.columns), "status", *value_exprs
    )


def _build_unquote_expr(field: str) -> str:
    inner = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL WHEN startswith({field}, '"') THEN {inner} ELSE {field} END"""


def _build_full_match_expr(column: str, pattern: str) -> str:
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"{column} RLIKE {literal(anchored_pattern)}"
