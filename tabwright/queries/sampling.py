"""Queries that assign rows to folds, splits and per-tree samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators import sampling
from tabwright.plans.training import DEFAULT_PARAMS
from tabwright.queries.inputs import ID, LABEL, feature_rows, load_train_passengers
from tabwright.sources.tables import FEATURES


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign the training passengers to five folds of equal size."""
    return sampling.assign_folds(load_train_passengers(spark, data_dir), ID)


def split_train_val_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the feature rows into exactly 80% train and 10% validation, with the remainder as test."""
    return sampling.assign_splits(
        feature_rows(spark, data_dir).select("row_id", LABEL), "row_id"
    )


def subsample_per_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25% row and feature subsamples used to train each tree of the default forest."""
    params = DEFAULT_PARAMS
    return sampling.subsample(
        feature_rows(spark, data_dir),
        "row_id",
        FEATURES,
        params.epoch,
        params.sample_ratio,
        params.feature_ratio,
    )
