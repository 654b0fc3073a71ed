"""Queries that apply the stored forests to the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.boosting import candidates, importance, prediction
from tabwright.boosting.candidates import HESSIAN_EXPR
from tabwright.operators.evaluation import compute_classification_metrics
from tabwright.operators.reshape import with_columns
from tabwright.queries.inputs import (
    LABEL,
    feature_rows,
    load_stored_forest,
    load_stored_forests,
)
from tabwright.sources.tables import FEATURES


def boost_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row with each stored forest, returning the probability and predicted class."""
    features_df = feature_rows(spark, data_dir)
    forests = load_stored_forests(spark, data_dir)
    return forests.per_forest(prediction.predict_with_each, features_df, "row_id")


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all stored forests in one pass and rank by accuracy. Every model appears, even for empty input."""
    features_df = feature_rows(spark, data_dir)
    forests = load_stored_forests(spark, data_dir)
    scored_df = forests.per_forest(prediction.predict_with_each, features_df, LABEL)
    all_models_df = scored_df.unionByName(
        forests.nodes.select("model_id"), allowMissingColumns=True
    )
    rank_expr = "row_number() OVER (ORDER BY acc DESC, model_id)"
    return with_columns(
        compute_classification_metrics(
            all_models_df, LABEL, "prediction", ["model_id"]
        ),
        {"place": rank_expr},
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored forest's loss and accuracy after every boosting round."""
    return load_stored_forests(spark, data_dir).per_tree(
        prediction.learning_curves, feature_rows(spark, data_dir), LABEL
    )


def leaf_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the leaf values of the first stored forest on the current data."""
    features_df = feature_rows(spark, data_dir)
    forest = load_stored_forest(spark, data_dir)
    return forest.per_tree(prediction.leaf_statistics, features_df, LABEL).drop(
        "model_id"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the split count, row coverage and gain per stored forest and feature on the current data."""
    forests = load_stored_forests(spark, data_dir)
    leaf_stats_df = forests.per_tree(
        prediction.leaf_statistics, feature_rows(spark, data_dir), LABEL
    )
    return importance.compute_feature_importance(leaf_stats_df, forests.nodes, FEATURES)


def _predict_with_first_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_stored_forest(spark, data_dir).with_only_forest(
        prediction.predict, feature_rows(spark, data_dir)
    )


def weighted_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact split candidates per feature, weighting rows by their Hessian under the first stored forest."""
    return candidates.compute_weighted_cuts(
        _predict_with_first_forest(spark, data_dir), FEATURES, HESSIAN_EXPR
    )


def approx_weighted_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 33 split candidates per feature, using the same Hessian weights as ``weighted_quantiles``."""
    return candidates.estimate_weighted_cuts(
        _predict_with_first_forest(spark, data_dir), FEATURES, HESSIAN_EXPR
    )


def best_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feature's best root split for the first stored forest's next tree, and flag the best overall."""
    return candidates.find_best_root_splits(
        _predict_with_first_forest(spark, data_dir),
        FEATURES,
        f"{LABEL} - probability",
        HESSIAN_EXPR,
    )
