"""Queries for categorical encoding and row-level feature engineering."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.derive import (
    cross,
    cross_name,
    build_crosses,
    build_polynomial_terms,
)
from tabwright.functions.sql import quote
from tabwright.operators.encoding import (
    OneHotEncoder,
    OrdinalEncoder,
    one_hot_encode_aligned,
)
from tabwright.operators.reshape import (
    column_name,
    melt_numbers,
    union_train_test,
    with_columns,
)
from tabwright.queries.inputs import (
    CATEGORICAL,
    ID,
    feature_rows,
    passengers,
    load_train_passengers,
)


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode sibsp, parch, embarked and ticket as indices into their sorted training vocabularies."""
    output_names = {
        column: f"{column}_code" for column in ("sibsp", "parch", "embarked", "ticket")
    }
    data = passengers(spark, data_dir, *output_names)
    return (
        OrdinalEncoder(list(output_names))
        .fit(data.train)
        .transform(data.stacked())
        .withColumnsRenamed(output_names)
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's active one-hot indices and names. Binary columns use a single indicator."""
    valid_sex_expr = "IF(sex IN ('female', 'male'), sex, NULL) AS sex"
    data = passengers(
        spark,
        data_dir,
        *(valid_sex_expr if column == "sex" else column for column in CATEGORICAL),
    )
    return (
        OneHotEncoder(CATEGORICAL, collapse_binary=True)
        .fit(data.train)
        .sparse(data.stacked())
        .drop(*CATEGORICAL)
    )


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the train and test sets separately, then align their columns by padding with zeros."""
    columns = ["parch", "embarked"]
    return union_train_test(
        *one_hot_encode_aligned(*passengers(spark, data_dir, *columns), columns)
    )


def cross_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature cross, such as ``3&male``, for every pair of categorical columns."""
    return load_train_passengers(
        spark,
        data_dir,
        *(
            f"{cross(pair)} AS {'_'.join(pair)}"
            for pair in combinations(CATEGORICAL, 2)
        ),
    )


def cross_pairs_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sparse one-hot encoding of all pairwise feature crosses, using the training vocabulary."""
    cross_exprs = build_crosses(CATEGORICAL)
    data = passengers(
        spark,
        data_dir,
        *(f"{expr} AS {quote(name)}" for name, expr in cross_exprs.items()),
    )
    return (
        OneHotEncoder(list(cross_exprs))
        .fit(data.train)
        .sparse(data.stacked())
        .drop(*cross_exprs)
    )


def cross_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross all five categorical columns into a single feature and one-hot encode it."""
    cross_column = cross_name(CATEGORICAL)
    train_df = load_train_passengers(
        spark, data_dir, f"{cross(CATEGORICAL)} AS {quote(cross_column)}"
    )
    encoded_df = OneHotEncoder([cross_column]).fit(train_df).sparse(train_df)
    indicator_exprs = [
        "get(hot_positions, 0) AS hot_position",
        "get(hot_names, 0) AS hot_name",
    ]
    return encoded_df.selectExpr(
        ID, f"{quote(cross_column)} AS crossed", "width", *indicator_exprs
    )


def polynomial_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute degree-2 and degree-3 terms for each pair of f56, f57 and f58, with one row per input row and term."""
    terms = build_polynomial_terms(["f56", "f57", "f58"], degree=3)
    long_df = melt_numbers(
        with_columns(feature_rows(spark, data_dir), terms), list(terms), "row_id"
    )
    return long_df.selectExpr(
        "row_id", f"{column_name(list(terms))} AS feature", "value AS term_value"
    )
