"""Queries that run the feature engineering stages on the passenger data."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tabwright.boosting.params import BoostingParams
from tabwright.functions.sql import array, literal, quote, quote_all
from tabwright.operators.reshape import spread
from tabwright.operators.selection import SELECTED
from tabwright.plans import model_tables
from tabwright.plans.cleaning import clean, clean_categories
from tabwright.plans.feature_stages import (
    FeatureBlock,
    DiscreteCounts,
    choose_group_keys,
    cross_stage,
    add_train_test_features,
    group_stage,
    fit_ordinal_encoder,
    target_stage,
)
from tabwright.plans.model_tables import CLEANED, CROSSES, GROUPS, TARGETS
from tabwright.plans.saved_model import fit_and_save, score_raw_rows
from tabwright.queries.inputs import ID, LABEL, load_raw_passengers
from tabwright.sources.tables import read_with_inferred_schema, table_path, write_table
from tabwright.sources.workspace import make_unique_path

_SELECTION_REPORT_COLUMNS = (
    "varies",
    "f_score",
    "mi",
    "train_mean",
    "test_mean",
    "selected",
)


def _run_stage(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    stage_name: str,
    fit_stage: Callable[..., FeatureBlock],
) -> DataFrame:
    """Write the cleaned data, fit a feature block on it, write the block's features and return its report."""
    output_dir = output or make_unique_path(spark, "features")
    raw = load_raw_passengers(spark, data_dir)
    cleaned = clean(
        raw,
        lambda df, split: write_table(
            spread(df, ID), f"{output_dir}/{CLEANED}/{split}"
        ),
    )
    block = fit_stage(cleaned, DiscreteCounts.of(cleaned))
    add_train_test_features(cleaned, [block], [ID]).write(f"{output_dir}/{stage_name}")
    return block.report


def cross_feature_stage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the selected base features and pairwise cross indicators, and report on every candidate."""
    return _run_stage(spark, data_dir, output, CROSSES, cross_stage)


def select_group_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which cleaned categorical columns are predictive enough of survival to use as grouping keys."""
    train_df = read_with_inferred_schema(spark, data_dir, "passengers_train")
    categories_df = clean_categories(train_df)
    report_df = choose_group_keys(
        fit_ordinal_encoder(categories_df).transform(categories_df)
    ).report
    return report_df.selectExpr(
        "feature AS column_name", "chi2", "mi", f"outcome = '{SELECTED}' AS is_key"
    )


def group_feature_stage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the selected group statistics for the chosen grouping keys, and report on every candidate."""
    report_df = _run_stage(spark, data_dir, output, GROUPS, group_stage)
    return report_df.select("feature", *_SELECTION_REPORT_COLUMNS)


def target_feature_stage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the selected out-of-fold target encodings, and report on every candidate."""
    report_df = _run_stage(spark, data_dir, output, TARGETS, target_stage)
    return report_df.select("feature", "key_column", *_SELECTION_REPORT_COLUMNS)


def _build_feature_exprs(blocks: Mapping[str, Sequence[str]]) -> list[str]:
    """Build SQL expressions for the base features plus one array per derived block, sorted by column name."""
    cross_cols, group_cols, target_cols = (
        sorted(blocks[name]) for name in (CROSSES, GROUPS, TARGETS)
    )
    active_crosses = array(
        f"IF({quote(name)} = 1, {literal(name)}, NULL)" for name in cross_cols
    )
    return [
        *blocks[CLEANED],
        f"array_compact(CAST({active_crosses} AS array<string>)) AS crosses",
        f"CAST({array(quote_all(group_cols))} AS array<double>) AS group_values",
        f"CAST({array(quote_all(target_cols))} AS array<double>) AS target_values",
    ]


def build_model_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all four stages and return the union of the final tables, with one array column per derived block."""
    paths = table_path(data_dir, "passengers_train"), table_path(
        data_dir, "passengers_test"
    )
    result = model_tables.build_model_tables(
        spark, *paths, output or make_unique_path(spark, "features")
    )
    return result.tables.stacked().selectExpr(
        "dataset", ID, LABEL, *_build_feature_exprs(result.blocks)
    )


def score_with_saved_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the feature pipeline and a forest, then score the test set using only the saved model."""
    output_dir = output or make_unique_path(spark, "saved-model")
    raw = load_raw_passengers(spark, data_dir)
    model = fit_and_save(
        raw.train, f"{output_dir}/model", BoostingParams(learning_rate=0.1)
    )
    scores_df = score_raw_rows(f"{output_dir}/model", raw.test, f"{output_dir}/scores")
    return scores_df.selectExpr(
        ID,
        *_build_feature_exprs(model.features.names),
        "leaf_sum",
        "probability",
        "prediction",
    )
