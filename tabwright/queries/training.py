"""Queries that train gradient-boosted forests."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tabwright.boosting.params import DEFAULT_GRID, PARAMETER_TYPES, BoostingParams
from tabwright.boosting.prediction import predict
from tabwright.functions.metrics import CONFUSION_CELLS
from tabwright.functions.sql import array, literal, quote_all
from tabwright.operators.encoding import OneHotEncoder
from tabwright.operators.reshape import with_columns
from tabwright.plans import training, tuning
from tabwright.plans.datasets import TrainTest
from tabwright.plans.model_tables import build_model_views
from tabwright.queries.inputs import (
    CATEGORICAL,
    ID,
    LABEL,
    NUMERIC,
    load_labelled_features,
    load_train_passengers,
    load_unlabelled_passengers,
)
from tabwright.sources.forests import node_table, save_forest
from tabwright.sources.tables import read_table, table_path
from tabwright.sources.workspace import make_unique_path

_UNSAMPLED_PARAMS = BoostingParams(tree_height=3, feature_ratio=1, sample_ratio=1)


def grow_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a single tree of height 6 without row or column subsampling and return its nodes."""
    forest = load_labelled_features(spark, data_dir).fit(
        BoostingParams(epoch=1, feature_ratio=1, sample_ratio=1)
    )
    return node_table(spark, forest).drop("tree_no")


def boost_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten boosted trees of height 3 without row or column subsampling and return their nodes."""
    return node_table(
        spark, load_labelled_features(spark, data_dir).fit(_UNSAMPLED_PARAMS)
    )


def train_on_one_hot_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """One-hot encode and save the passengers, fit on the saved training table and score train and test."""
    raw = TrainTest(
        load_train_passengers(spark, data_dir, LABEL, *NUMERIC, *CATEGORICAL),
        load_unlabelled_passengers(spark, data_dir, *NUMERIC, *CATEGORICAL),
    )
    encoded = raw.map(OneHotEncoder(CATEGORICAL).fit(raw.train).transform)
    saved = encoded.write(output or make_unique_path(spark, "one-hot"), LABEL)
    forest = training.LabelledDataset.of(saved.train, ID, LABEL).fit(_UNSAMPLED_PARAMS)
    indicator_cols = saved.test.drop(ID, *NUMERIC).columns
    scores_df = with_columns(
        predict(saved.stacked(), forest),
        {"cells": f"{array(quote_all(indicator_cols))}::array<int>"},
    )
    active_cols_expr = f"filter({literal(indicator_cols)}::array<string>, (name, i) -> cells[i] = 1) AS hot_columns"
    return scores_df.selectExpr(
        "dataset", ID, "cells", active_cols_expr, "probability", "prediction"
    )


def boost_fit_sampled(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the default forest with 25% row and column subsampling per tree, save it and return its nodes."""
    forest = load_labelled_features(spark, data_dir).fit(training.DEFAULT_PARAMS)
    save_forest(spark, forest, output or make_unique_path(spark, "forest"))
    return node_table(spark, forest)


def train_and_evaluate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the default forest on the train split of the feature rows and evaluate it on each split."""
    return training.train_and_evaluate(
        load_labelled_features(spark, data_dir),
        output or make_unique_path(spark, "training"),
    ).metrics.drop("log_loss")


def training_curves(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the default forest's train and validation loss and accuracy per boosting round to detect overfitting."""
    output_dir = output or make_unique_path(spark, "training")
    return training.train_and_evaluate(
        load_labelled_features(spark, data_dir), output_dir
    ).curves


def cross_validate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation and return the out-of-fold prediction for each feature row."""
    return training.cross_validate(load_labelled_features(spark, data_dir)).select(
        "row_id", LABEL, "fold", "probability", "prediction"
    )


def grid_search_resumable(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume the interrupted search over the default grid and return the newly run trials."""
    previous_trials_df = read_table(spark, data_dir, "stopped_search")
    trials_df = tuning.grid_search(
        load_labelled_features(spark, data_dir),
        DEFAULT_GRID,
        output or make_unique_path(spark, "search-log"),
        previous_trials_df,
    )
    return trials_df.selectExpr(
        *PARAMETER_TYPES,
        "time_s",
        f"{' + '.join(CONFUSION_CELLS)} AS n_test",
        *CONFUSION_CELLS,
        "acc",
        "pre",
        "spe",
        "f1",
    )


def refit_best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit with the parameters of the interrupted search's most accurate trial and score every feature row."""
    params = tuning.get_best_params(read_table(spark, data_dir, "stopped_search"))
    param_exprs = [
        f"{literal(value)} AS {name}" for name, value in asdict(params).items()
    ]
    scores_df = training.fit_and_score(load_labelled_features(spark, data_dir), params)
    return scores_df.selectExpr(
        "row_id", LABEL, "split", "probability", "prediction", *param_exprs
    )


def predict_submission(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline on the raw passenger data and write test set survival predictions to a CSV file."""
    paths = table_path(data_dir, "passengers_train"), table_path(
        data_dir, "passengers_test"
    )
    return training.predict_submission(
        spark, *paths, output or make_unique_path(spark, "submission")
    )


def target_encoding_ablation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate the passenger classifier with and without the target-encoded features."""
    train_path = table_path(data_dir, "passengers_train")
    output_dir = output or make_unique_path(spark, "features")
    return training.compare_target_encoding(
        build_model_views(spark, train_path, None, output_dir)
    )
