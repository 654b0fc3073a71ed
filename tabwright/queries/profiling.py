"""Data profiling queries to run before feature engineering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators import correlation, profiling
from tabwright.operators.binning import compute_histogram, compute_value_ranges
from tabwright.operators.imputation import fill_sequentially
from tabwright.operators.ordering import descending
from tabwright.plans.datasets import PASSENGERS
from tabwright.queries.inputs import (
    ID,
    LABEL,
    feature_rows,
    passengers,
    load_train_passengers,
)
from tabwright.sources.tables import FEATURES, read_with_inferred_schema

CATEGORY_COLUMNS = ("pclass", "sex", "sibsp", "parch", "ticket", "cabin", "embarked")


def profile_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw passenger columns: role, completeness, cardinality, stddev, negative count and age correlation."""
    return profiling.profile_table(
        read_with_inferred_schema(spark, data_dir, "passengers_train"),
        PASSENGERS.roles,
        "age",
        PASSENGERS.codes,
    )


def profile_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness, mean, standard deviation and range of each feature."""
    return profiling.profile_numbers(feature_rows(spark, data_dir), FEATURES)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passengers per distinct value of each categorical column, including null."""
    return profiling.count_values(
        load_train_passengers(spark, data_dir, *CATEGORY_COLUMNS), CATEGORY_COLUMNS
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's cardinality to distinguish categorical features from continuous ones."""
    return profiling.estimate_distinct_counts(feature_rows(spark, data_dir), FEATURES)


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report test set categories that are absent from the training set and therefore unknown to the encoders."""
    return profiling.find_unseen_categories(
        *passengers(spark, data_dir, *CATEGORY_COLUMNS), ID, CATEGORY_COLUMNS
    )


def find_negative_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all negative feature values. The chi-squared test is undefined for features that contain any."""
    return profiling.find_negative_values(
        feature_rows(spark, data_dir), "row_id", FEATURES
    )


def histogram_before_after_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-bin age histograms before and after hot-deck imputation to check for distribution shift."""
    df = load_train_passengers(
        spark, data_dir, "pclass", "age AS original", "age AS filled"
    )
    imputed_df = fill_sequentially(df, "filled", ID, descending(df, "pclass"))
    return compute_histogram(
        imputed_df,
        ["original", "filled"],
        compute_value_ranges(df, ["original"])["original"],
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each feature pair over the rows where both are non-null."""
    return correlation.correlation_matrix(feature_rows(spark, data_dir), FEATURES)


def rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their signed and absolute correlation with the label."""
    return correlation.rank_correlations(feature_rows(spark, data_dir), FEATURES, LABEL)
