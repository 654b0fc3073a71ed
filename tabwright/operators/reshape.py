"""Reshaping helpers: convert between wide and long formats, join feature blocks and align schemas."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.sql import array, literal, quote, quote_all
from tabwright.session import get_parallelism
from tabwright.sources.workspace import create_local_dataframe

# In long format, the index of a row's source column in the caller's column list.
COLUMN_INDEX = "_column"

_SMALL_TABLE_ROWS_PER_CORE = 1_000_000


def project(rows: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Select columns from a mapping of output name to SQL expression."""
    return rows.selectExpr(*(f"{sql} AS {quote(name)}" for name, sql in exprs.items()))


def with_columns(rows: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in a single projection, given a mapping of name to SQL expression."""
    existing_cols = rows.columns
    if exprs.keys().isdisjoint(existing_cols):
        return rows.selectExpr(
            "*", *(f"{sql} AS {quote(name)}" for name, sql in exprs.items())
        )
    return project(rows, {name: quote(name) for name in existing_cols} | dict(exprs))


def aggregate(
    rows: DataFrame, keys: Sequence[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute aggregates from a mapping of output name to SQL expression."""
    return rows.groupBy(*quote_all(keys)).agg(
        *(F.expr(f"{sql} AS {quote(name)}") for name, sql in agg_exprs.items())
    )


def select(rows: DataFrame, *names: str) -> DataFrame:
    """Select columns by their literal names, escaping any special characters."""
    return rows.selectExpr(*quote_all(names))


def nan_to_null(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN with null. Spark treats NaN as a regular value that is greater than any other."""
    float_dtypes = {
        name: dtype for name, dtype in rows.dtypes if dtype in ("double", "float")
    }
    selected_cols = [
        name for name in float_dtypes if columns is None or name in columns
    ]
    if not selected_cols:
        return rows
    return with_columns(
        rows,
        {
            name: f"nanvl({quote(name)}, CAST(NULL AS {float_dtypes[name]}))"
            for name in selected_cols
        },
    )


def union_train_test(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union train and test by name, tagged by a leading ``dataset`` column. Missing columns are filled with null."""
    return train_df.selectExpr("'train' AS dataset", "*").unionByName(
        test_df.selectExpr("'test' AS dataset", "*"), allowMissingColumns=True
    )


def melt_numbers(rows: DataFrame, columns: Sequence[str], *id_exprs: str) -> DataFrame:
    """Unpivot numeric ``columns`` to ``(id_exprs..., _column, value)`` rows, replacing NaN with null.

    Aggregating this long format by ``_column`` handles any number of columns in one pass of compact generated
    code, with map-side aggregation before the shuffle. ``id_exprs`` are SQL expressions to keep on each row.
    """
    values_expr = array(f"DOUBLE({quote(column)})" for column in columns)
    long_df = rows.selectExpr(
        *id_exprs,
        f"posexplode(CAST({values_expr} AS array<double>)) AS ({COLUMN_INDEX}, value)",
    )
    return long_df.withColumn("value", F.expr("nanvl(value, NULL)"))


def melt_typed(
    rows: DataFrame, columns: Sequence[str], *id_exprs: str
) -> tuple[DataFrame, dict[str, str]]:
    """Like ``melt_numbers``, but preserve mixed column types so that numbers still sort numerically.

    The result has one value column per data type. Also returns a mapping from input column to value column.
    """
    dtypes = dict(rows.dtypes)
    distinct_dtypes = list(dict.fromkeys(dtypes[column] for column in columns))
    value_cols = {
        column: f"_value{distinct_dtypes.index(dtypes[column])}" for column in columns
    }
    stack_args = []
    for position, column in enumerate(columns):
        stack_args += [
            str(position),
            *(
                quote(column) if dtype == dtypes[column] else "NULL"
                for dtype in distinct_dtypes
            ),
        ]
    aliases = ", ".join(
        [COLUMN_INDEX, *(f"_value{i}" for i in range(len(distinct_dtypes)))]
    )
    stack_expr = f"stack({len(columns)}, {', '.join(stack_args)}) AS ({aliases})"
    return nan_to_null(rows, columns).selectExpr(*id_exprs, stack_expr), value_cols


def melt_text(rows: DataFrame, columns: Sequence[str], *id_exprs: str) -> DataFrame:
    """Like ``melt_numbers``, but cast every value to string."""
    values_expr = array(f"STRING({quote(column)})" for column in columns)
    return nan_to_null(rows, columns).selectExpr(
        *id_exprs, f"posexplode({values_expr}) AS ({COLUMN_INDEX}, value)"
    )


def column_name(columns: Sequence[str]) -> str:
    """Build a SQL expression that maps the ``_column`` index to its column name."""
    return f"STRING(get({literal(list(columns))}, {COLUMN_INDEX}))"


def attach_column_names(
    results_df: DataFrame, columns: Sequence[str], name: str = "feature"
) -> DataFrame:
    """Join column names to a table with one row per ``_column``, adding a row of nulls for any missing column.

    ``results_df`` has at most one row per column, so it is safe to broadcast.
    """
    names_df = create_local_dataframe(
        results_df.sparkSession,
        enumerate(columns),
        f"{COLUMN_INDEX} int, {name} string",
    )
    return names_df.join(F.broadcast(results_df), COLUMN_INDEX, "left")


def align_columns(
    left_df: DataFrame, right_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Give both DataFrames the same columns in the same order, filling missing columns with 0.

    The wider DataFrame's columns come first (those of ``left_df`` on a tie). Names are matched exactly, even in a
    case-insensitive session, because indicator names such as ``port_s`` and ``port_S`` are derived from data.
    """
    wider_df, narrower_df = (
        (left_df, right_df)
        if len(left_df.columns) >= len(right_df.columns)
        else (right_df, left_df)
    )
    dtypes = dict(wider_df.dtypes)
    dtypes |= {name: dtype for name, dtype in narrower_df.dtypes if name not in dtypes}

    def align_to_schema(df: DataFrame) -> DataFrame:
        aliases = {name: f"_{position}" for position, name in enumerate(df.columns)}
        exprs = [
            aliases.get(name, f"CAST(0 AS {dtype})") for name, dtype in dtypes.items()
        ]
        return df.toDF(*aliases.values()).selectExpr(*exprs).toDF(*dtypes)

    left_df = align_to_schema(left_df)
    right_df = align_to_schema(right_df)
    require_same_columns(left_df.columns, right_df.columns, exact_case=True)
    return left_df, right_df


def ignoring_case(name: str) -> str:
    """Normalize a column name to match Spark's case-insensitive comparison."""
    return "".join(
        (char.upper() if len(char.upper()) == 1 else char).lower()[0] for char in name
    )


def require_same_columns(
    left_cols: Sequence[str], right_cols: Sequence[str], exact_case: bool = False
) -> None:
    """Raise if the columns differ in name or order, or contain duplicates (ignoring case unless ``exact_case``)."""
    if list(left_cols) != list(right_cols):
        raise ValueError(
            f"tables differ in their columns or column order: {sorted(set(left_cols) ^ set(right_cols))}"
        )
    name_counts = Counter(left_cols if exact_case else map(ignoring_case, left_cols))
    if duplicates := [name for name, count in name_counts.items() if count > 1]:
        raise ValueError(f"repeated columns: {duplicates}")


def assemble(base: DataFrame, blocks: Sequence[DataFrame], row_id: str) -> DataFrame:
    """Left-join feature blocks to ``base`` on a unique row id, skipping columns that are already present.

    Blocks have a row for every base row, but compress so well that Spark could underestimate their size and
    broadcast them, so a sort-merge join is forced. No shuffle is needed if all inputs are bucketed identically.
    """
    # Pack each block into one array per data type, so the joins copy whole arrays instead of individual fields.
    output_exprs = {name: quote(name) for name in base.columns}
    for block_idx, block in enumerate(blocks):
        arrays: dict[str, list[str]] = {}
        for name, dtype in block.dtypes:
            if name not in output_exprs:
                array_col = quote(f"_block{block_idx} {dtype}")
                output_exprs[name] = (
                    f"{array_col}[{len(arrays.setdefault(array_col, []))}] AS {quote(name)}"
                )
                arrays[array_col].append(quote(name))
        if arrays:
            packed_df = block.selectExpr(
                quote(row_id),
                *(
                    f"{array(names)} AS {array_col}"
                    for array_col, names in arrays.items()
                ),
            )
            base = base.join(packed_df.hint("merge"), row_id, "left")
    return base.selectExpr(*output_exprs.values())


def spread(rows: DataFrame, row_id: str) -> DataFrame:
    """Repartition a narrow DataFrame across all cores before hundreds of columns are added.

    Only small tables, which may come from a few small files, are shuffled. Large ones already have enough partitions.
    """
    n_cores = get_parallelism(rows.sparkSession)
    return (
        rows.repartition(n_cores, quote(row_id))
        if rows.count() < n_cores * _SMALL_TABLE_ROWS_PER_CORE
        else rows
    )
