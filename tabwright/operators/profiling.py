"""Data profiling: completeness, dispersion, distinct values and anomalous values. NaN is treated as missing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.derive import recode
from tabwright.functions.sql import literal, mean, quote
from tabwright.operators.correlation import correlation_aggregates, pearson_sql
from tabwright.operators.reshape import (
    COLUMN_INDEX,
    aggregate,
    column_name,
    melt_numbers,
    melt_text,
    melt_typed,
    attach_column_names,
    select,
    union_train_test,
    with_columns,
)
from tabwright.operators.roles import ColumnRoles

# 2^14 registers give a relative standard error of about 0.8%.
_SKETCH_BITS = 14
_STDDEV_SQL = "IF(min(value) = max(value), 0D, stddev_pop(value))"


def approx_distinct_sql(expr: str) -> str:
    """Build a SQL aggregate that estimates the distinct non-null count with a fixed-size, mergeable HLL sketch."""
    return f"hll_sketch_estimate(hll_sketch_agg(IF({expr} IS NULL, NULL, xxhash64({expr})), {_SKETCH_BITS}))"


def profile_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's non-null count and fraction, mean, population standard deviation, min and max."""
    agg_exprs = {
        "n_present": "count(value)",
        "share_present": "count(value) / count(1)",
        "mean": mean("value"),
        "std": _STDDEV_SQL,
        "min_value": "min(value)",
        "max_value": "max(value)",
    }
    profile_df = attach_column_names(
        aggregate(melt_numbers(df, columns), [COLUMN_INDEX], agg_exprs), columns
    )
    return with_columns(profile_df, {"n_present": "coalesce(n_present, 0)"}).drop(
        COLUMN_INDEX
    )


def profile_table(
    df: DataFrame,
    roles: ColumnRoles,
    target_col: str,
    encodings: Mapping[str, Mapping[str, int]] | None = None,
) -> DataFrame:
    """Report each column's role, completeness and exact distinct count.

    For features, also report the standard deviation, negative value count and correlation with the feature
    ``target_col``. String categories are mapped to numbers using ``encodings`` for these statistics.
    """
    roles.check(df)
    columns, features = df.columns, roles.features(df)
    long_df, _ = melt_typed(df, columns)
    is_not_null = " OR ".join(
        f"{value_col} IS NOT NULL" for value_col in long_df.columns[1:]
    )
    count_exprs = {
        "n_rows": "sum(count)",
        "n_present": f"sum(IF({is_not_null}, count, 0))",
        "n_distinct": f"count_if({is_not_null})",
    }
    counts_df = aggregate(
        long_df.groupBy(*long_df.columns).count(), [COLUMN_INDEX], count_exprs
    )

    cast_exprs = {name: f"try_cast({quote(name)} AS double)" for name in features}
    encoded_df = with_columns(
        df,
        cast_exprs
        | {name: recode(name, mapping) for name, mapping in (encodings or {}).items()},
    )
    numeric_long_df = melt_numbers(
        encoded_df, features, f"nanvl(DOUBLE({quote(target_col)}), NULL) AS target"
    )
    stat_exprs = {
        "std": _STDDEV_SQL,
        "n_negative": "count_if(value < 0)",
        **correlation_aggregates("value", "target"),
    }
    stats_df = with_columns(
        aggregate(numeric_long_df, [COLUMN_INDEX], stat_exprs),
        {"column_name": column_name(features)},
    ).drop(COLUMN_INDEX)

    joined_df = attach_column_names(counts_df, columns, "column_name").join(
        F.broadcast(stats_df), "column_name", "left"
    )
    return joined_df.selectExpr(
        "column_name",
        f"{column_name([roles.by_column[name] for name in columns])} AS column_role",
        "coalesce(n_present, 0) AS n_present",
        "try_divide(n_present, n_rows) AS share_present",
        "coalesce(n_distinct, 0) AS n_distinct",
        "std",
        f"IF(array_contains({literal(features)}, column_name), coalesce(n_negative, 0), NULL) AS n_negative",
        f"{pearson_sql('products', 'squares_a', 'squares_b')} AS {quote(target_col + '_corr')}",
    )


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return value counts as ``(column_name, category, n_rows)``, with values cast to string and nulls included."""
    counts_df = melt_text(df, columns).groupBy(COLUMN_INDEX, "value").count()
    return counts_df.selectExpr(
        f"{column_name(columns)} AS column_name", "value AS category", "count AS n_rows"
    )


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each numeric column."""
    count_exprs = {
        "n_present": "count(value)",
        "n_distinct": approx_distinct_sql("value + 0D"),
    }
    estimates_df = attach_column_names(
        aggregate(melt_numbers(df, columns), [COLUMN_INDEX], count_exprs), columns
    )
    return estimates_df.selectExpr(
        "feature", *(f"coalesce({name}, 0) AS {name}" for name in count_exprs)
    )


def find_negative_values(
    df: DataFrame, row_id: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``(row id, feature, cell_value)`` for every negative value."""
    negative_df = melt_numbers(df, columns, quote(row_id)).filter("value < 0")
    return negative_df.selectExpr(
        quote(row_id), f"{column_name(columns)} AS feature", "value AS cell_value"
    )


def find_unseen_categories(
    train_df: DataFrame, test_df: DataFrame, row_id: str, columns: Sequence[str]
) -> DataFrame:
    """Return test categories missing from the same training column, with their row count and minimum row id."""
    combined_df = union_train_test(
        select(train_df, *columns), select(test_df, row_id, *columns)
    )
    long_df = melt_text(
        combined_df, columns, "dataset = 'train' AS in_train", f"{quote(row_id)} AS id"
    ).filter("value IS NOT NULL")
    categories_df = aggregate(
        long_df,
        [COLUMN_INDEX, "value"],
        {"seen": "max(in_train)", "n_rows": "count(1)", "id": "min(id)"},
    )
    return categories_df.filter("NOT seen").selectExpr(
        f"{column_name(columns)} AS column_name",
        "value AS category",
        "n_rows",
        f"id AS {quote('first_' + row_id)}",
    )
