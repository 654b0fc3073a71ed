"""Queries that recode, bin and impute raw columns. All estimators are fitted on the labelled passengers only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.sql import literal
from tabwright.operators.binning import EqualWidthBinner
from tabwright.operators.imputation import (
    DonorImputer,
    MeanImputer,
    ModeImputer,
    fill_by_correlated_order,
    fill_sequentially,
)
from tabwright.operators.reshape import nan_to_null, with_columns
from tabwright.plans.cleaning import apply_roles_and_codes, clean
from tabwright.queries.inputs import (
    ID,
    NUMERIC,
    feature_rows,
    passengers,
    load_raw_passengers,
    load_train_passengers,
)
from tabwright.sources.tables import FEATURES, write_table
from tabwright.sources.workspace import make_unique_path


def clean_passengers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and read back the seven numeric base features of every passenger, with all missing values imputed."""
    folder = output or make_unique_path(spark, "cleaned")
    return clean(
        load_raw_passengers(spark, data_dir),
        lambda df, split: write_table(df, f"{folder}/{split}"),
    ).stacked()


def recode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the discarded columns and encode known sex and port values, passing unmapped values through."""
    return apply_roles_and_codes(
        load_raw_passengers(spark, data_dir), keep_unlisted=True
    ).stacked()


def equal_width_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretize age and fare into five equal-width bins, using -1 for missing or out-of-range values."""
    data = passengers(spark, data_dir, "age AS age_bin", "fare AS fare_bin")
    return (
        EqualWidthBinner(["age_bin", "fare_bin"], missing_code=-1)
        .fit(data.train)
        .transform(data.stacked())
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute seven columns with their modes, and count the imputed values per passenger."""
    columns = ["sex", "age", "sibsp", "parch", "fare", "cabin", "embarked"]
    data = passengers(spark, data_dir, *columns)
    imputer_model = ModeImputer(columns).fit(data.train)
    n_filled_expr = " + ".join(
        f"INT({imputer_model.fills(column)})" for column in columns
    )
    return imputer_model.transform(
        with_columns(nan_to_null(data.stacked()), {"n_filled": n_filled_expr})
    )


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute age and fare with their means, and flag the imputed values."""
    data = passengers(spark, data_dir, *NUMERIC)
    imputer_model = MeanImputer(NUMERIC).fit(data.train)
    flag_exprs = {f"{column}_filled": imputer_model.fills(column) for column in NUMERIC}
    return imputer_model.transform(
        with_columns(nan_to_null(data.stacked()), flag_exprs)
    )


def impute_sequential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing ages in passenger id order, recording the donor of each imputed value."""
    return fill_sequentially(load_train_passengers(spark, data_dir, "age"), "age", ID)


def impute_from_donor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute test set ages from the last training passenger with the same ticket, falling back to the last overall."""
    data = passengers(spark, data_dir, "age", "ticket")
    return (
        DonorImputer("age", "ticket", ID)
        .fit(data.train)
        .transform(data.test)
        .drop("ticket")
    )


def auto_hot_deck_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot-deck impute f61 from neighbouring rows, ordered by its most correlated feature with no missing values."""
    imputed_df, sort_feature = fill_by_correlated_order(
        feature_rows(spark, data_dir), "f61", "row_id", FEATURES
    )
    return imputed_df.selectExpr(
        "row_id", f"STRING({literal(sort_feature)}) AS sort_feature", "f61", "donor_id"
    )
