"""Ordinal and one-hot encoding for columns of any cardinality.

A vocabulary is a column's distinct non-null training values, sorted ascending: numbers by value, strings by code point.
Large vocabularies stay distributed: they are ranked by range partition and joined as lookup tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, count

from pyspark.sql import DataFrame

from tabwright.functions.sql import array, literal, quote, quote_all
from tabwright.operators.base import Learned, Learner
from tabwright.operators.lookup import Lookup, row_size_sql
from tabwright.operators.ordering import add_running_totals
from tabwright.operators.reshape import (
    COLUMN_INDEX,
    aggregate,
    ignoring_case,
    melt_typed,
    require_same_columns,
    select,
    union_train_test,
    with_columns,
)
from tabwright.session import get_broadcast_threshold
from tabwright.sources.workspace import checkpoint, checkpoint_with_metrics

# Integer and string vocabularies up to this size (about 50 values) are inlined as literals to avoid a join.
_MAX_INLINE_BYTES = 4096
_INLINE_TYPES = ("tinyint", "smallint", "int", "bigint", "string")


def _build_code_lookup(
    ranked_df: DataFrame, column_index: int, value_col: str, n_bytes: int
) -> Lookup:
    codes_df = ranked_df.filter(f"{COLUMN_INDEX} = {column_index}").selectExpr(
        f"{value_col} AS _value", "rank_before AS _code"
    )
    return Lookup(codes_df, ["_value"], n_bytes)


@dataclass(frozen=True)
class Vocabularies:
    """Per-column vocabularies, each stored as an inline list or a ``(_value, _code)`` lookup table."""

    entries: Mapping[str, list | Lookup]
    sizes: Mapping[str, int]

    @classmethod
    def learn(cls, df: DataFrame, columns: Sequence[str]) -> Vocabularies:
        """Build the vocabularies of all ``columns`` in a single pass over ``df``."""
        long_df, value_col_by_column = melt_typed(df, columns)
        value_cols = long_df.columns[1:]
        distinct_df = long_df.dropna("all", subset=value_cols).distinct()
        metric_exprs = []
        for i in range(len(columns)):
            metric_exprs += [
                f"count_if({COLUMN_INDEX} = {i})",
                f"coalesce(sum(IF({COLUMN_INDEX} = {i}, {row_size_sql(distinct_df)}, 0)), 0)",
            ]
        distinct_df, metrics = checkpoint_with_metrics(distinct_df, *metric_exprs)
        sizes, n_bytes = metrics[::2], metrics[1::2]

        dtypes = dict(df.dtypes)
        max_bytes = min(_MAX_INLINE_BYTES, get_broadcast_threshold(df.sparkSession))
        inline_indices = [
            i
            for i, column in enumerate(columns)
            if n_bytes[i] <= max_bytes and dtypes[column] in _INLINE_TYPES
        ]
        is_inline = f"{COLUMN_INDEX} IN ({', '.join(map(str, [-1, *inline_indices]))})"
        inline_rows = distinct_df.filter(is_inline).collect() if inline_indices else []
        entries = {
            columns[i]: sorted(
                row[value_col_by_column[columns[i]]]
                for row in inline_rows
                if row[0] == i
            )
            for i in inline_indices
        }
        if len(inline_indices) < len(columns):
            ranked_df = add_running_totals(
                distinct_df.filter(f"NOT {is_inline}"),
                value_cols,
                {"rank": "1L"},
                [COLUMN_INDEX],
                sum(sizes),
            )
            ranked_df = checkpoint(ranked_df.drop("rank_total"))
            for i, column in enumerate(columns):
                if i not in inline_indices:
                    entries[column] = _build_code_lookup(
                        ranked_df, i, value_col_by_column[column], n_bytes[i]
                    )
        return cls(
            {column: entries[column] for column in columns}, dict(zip(columns, sizes))
        )

    @property
    def code_columns(self) -> dict[str, str]:
        return {column: f"_code{i}" for i, column in enumerate(self.entries)}

    def attach_codes(self, df: DataFrame) -> DataFrame:
        """Add the ``code_columns``, holding each value's vocabulary index, or null for null and unseen values."""
        encoded_df, inline_exprs = df, {}
        for (column, vocabulary), code_col in zip(
            self.entries.items(), self.code_columns.values()
        ):
            if isinstance(vocabulary, Lookup):
                encoded_df = vocabulary.attach(
                    encoded_df, [quote(column)], like=df
                ).withColumnRenamed("_code", code_col)
            else:
                inline_exprs[code_col] = (
                    f"nullif(array_position({literal(vocabulary)}, {quote(column)}), 0) - 1"
                    if vocabulary
                    else "BIGINT(NULL)"
                )
        return with_columns(encoded_df, inline_exprs)

    def as_text(self) -> dict[str, list[str]]:
        """Return each vocabulary as a list of strings, for naming the indicator columns."""

        def to_strings(vocabulary: list | Lookup) -> list[str]:
            if isinstance(vocabulary, Lookup):
                return [
                    text
                    for _, text in sorted(
                        vocabulary.table.selectExpr("_code", "STRING(_value)").collect()
                    )
                ]
            return [str(value) for value in vocabulary]

        return {
            column: to_strings(vocabulary)
            for column, vocabulary in self.entries.items()
        }


@dataclass(eq=False)
class OrdinalEncoder(Learner):
    """Encodes categories as their vocabulary index. Unseen categories become null, or raise an error if ``strict``."""

    columns: Sequence[str]
    strict: bool = False

    def _fit(self, dataset: DataFrame) -> OrdinalEncoderModel:
        return OrdinalEncoderModel(
            Vocabularies.learn(dataset, self.columns), self.strict
        )


@dataclass(eq=False)
class OrdinalEncoderModel(Learned):
    vocabularies: Vocabularies
    strict: bool

    def _transform(self, dataset: DataFrame) -> DataFrame:
        code_cols = self.vocabularies.code_columns
        output_exprs = (
            {
                column: _strict_code_sql(column, code_col)
                for column, code_col in code_cols.items()
            }
            if self.strict
            else code_cols
        )
        return with_columns(self.vocabularies.attach_codes(dataset), output_exprs).drop(
            *code_cols.values()
        )


def _strict_code_sql(column: str, code_col: str) -> str:
    error_expr = f"raise_error(concat({literal(f'unseen category in {column}: ')}, STRING({quote(column)})))"
    return f"IF({code_col} IS NULL AND {quote(column)} IS NOT NULL, {error_expr}, {code_col})"


@dataclass(eq=False)
class OneHotEncoder(Learner):
    """Fits one ``{column}_{value}`` indicator per vocabulary entry. Null and unseen values encode as all zeros.

    With ``collapse_binary``, a two-valued column keeps its name and becomes a single indicator for the higher value.
    Spark column names are case-insensitive, so in the dense output a name that matches an earlier one, ignoring case,
    gets the suffix ``~2``, ``~3`` and so on.
    """

    columns: Sequence[str]
    collapse_binary: bool = False

    def _fit(self, dataset: DataFrame) -> OneHotEncoderModel:
        return OneHotEncoderModel(
            Vocabularies.learn(dataset, self.columns), self.collapse_binary
        )


@dataclass(eq=False)
class OneHotEncoderModel(Learned):
    """``transform`` replaces the encoded columns with 0/1 indicators; ``sparse`` scales to vocabularies of any size."""

    vocabularies: Vocabularies
    collapse_binary: bool

    def _is_collapsed(self, column: str) -> bool:
        return self.collapse_binary and self.vocabularies.sizes[column] == 2

    def _transform(self, dataset: DataFrame) -> DataFrame:
        code_cols = self.vocabularies.code_columns
        output_exprs = [
            (name, quote(name)) for name in dataset.columns if name not in code_cols
        ]
        for column, values in self.vocabularies.as_text().items():
            indicator_names = (
                {1: column}
                if self._is_collapsed(column)
                else {i: f"{column}_{v}" for i, v in enumerate(values)}
            )
            output_exprs += [
                (name, f"INT({code_cols[column]} <=> {code})")
                for code, name in indicator_names.items()
            ]
        encoded_df = self.vocabularies.attach_codes(dataset)
        return encoded_df.selectExpr(*(sql for _, sql in output_exprs)).toDF(
            *_disambiguate_names([name for name, _ in output_exprs])
        )

    def sparse(self, df: DataFrame) -> DataFrame:
        """Add ``width`` (the indicator count) and the ``hot_positions`` and ``hot_names`` of non-zero indicators."""
        widths = [
            1 if self._is_collapsed(column) else size
            for column, size in self.vocabularies.sizes.items()
        ]
        position_exprs, name_exprs = [], []
        for (column, code_col), offset in zip(
            self.vocabularies.code_columns.items(), accumulate(widths, initial=0)
        ):
            if self._is_collapsed(column):
                is_set = f"{code_col} = 1"
                position = offset
                name = literal(column)
            else:
                is_set = f"{code_col} IS NOT NULL"
                position = f"{offset} + {code_col}"
                name = f"concat({literal(column + '_')}, STRING({quote(column)}))"
            position_exprs.append(f"IF({is_set}, array(INT({position})), array())")
            name_exprs.append(f"IF({is_set}, array({name}), array())")
        return self.vocabularies.attach_codes(df).selectExpr(
            *quote_all(df.columns),
            f"INT({sum(widths)}) AS width",
            f"concat({', '.join(position_exprs)}) AS hot_positions",
            f"concat({', '.join(name_exprs)}) AS hot_names",
        )


def _disambiguate_names(names: Sequence[str]) -> list[str]:
    reserved = set(map(ignoring_case, names))
    seen = set()
    unique_names = []
    for name in names:
        if ignoring_case(name) in seen:
            name = next(
                candidate
                for suffix in count(2)
                if ignoring_case(candidate := f"{name}~{suffix}") not in reserved
            )
        reserved.add(ignoring_case(name))
        seen.add(ignoring_case(name))
        unique_names.append(name)
    return unique_names


def one_hot_encode_aligned(
    left_df: DataFrame, right_df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """One-hot encode two DataFrames and align their indicators as ``align_columns`` would, at any cardinality.

    In each output, ``columns`` are replaced by the indicator array ``cells`` and by ``n_padded``, the number of
    indicators that side was missing. Vocabularies are aligned as tables, which avoids creating a column per value.
    """
    long_df, value_col_by_column = melt_typed(
        union_train_test(select(left_df, *columns), select(right_df, *columns)),
        columns,
        "dataset",
    )
    value_cols = long_df.columns[2:]
    presence_exprs = {"in0": "any(dataset = 'train')", "in1": "any(dataset = 'test')"}
    vocabulary_df = aggregate(
        long_df.dropna("all", subset=value_cols),
        [COLUMN_INDEX, *value_cols],
        presence_exprs,
    )
    metric_exprs = (
        "count(1)",
        f"coalesce(sum({row_size_sql(vocabulary_df)}), 0)",
        "count_if(in0)",
        "count_if(in1)",
    )
    vocabulary_df, (total_width, n_bytes, *input_widths) = checkpoint_with_metrics(
        vocabulary_df, *metric_exprs
    )
    order_by = [
        f"(NOT in{input_widths.index(max(input_widths))})",
        COLUMN_INDEX,
        *value_cols,
    ]
    ranked_df = checkpoint(
        add_running_totals(vocabulary_df, order_by, {"rank": "1L"}, n_rows=total_width)
    )
    vocabularies = Vocabularies(
        {
            c: _build_code_lookup(ranked_df, i, value_col_by_column[c], n_bytes)
            for i, c in enumerate(columns)
        },
        {},
    )
    code_cols = vocabularies.code_columns.values()
    cells_expr = f"transform(array_repeat(0, {total_width}), (_zero, _at) -> INT(array_contains({array(code_cols)}, _at) <=> true))"

    def encode(df: DataFrame, input_width: int) -> DataFrame:
        output_exprs = {"cells": cells_expr, "n_padded": str(total_width - input_width)}
        return with_columns(vocabularies.attach_codes(df), output_exprs).drop(
            *columns, *code_cols
        )

    left_df, right_df = map(encode, (left_df, right_df), input_widths)
    require_same_columns(left_df.columns, right_df.columns)
    return left_df, right_df
