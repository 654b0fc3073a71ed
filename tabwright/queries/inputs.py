"""Loaders for the input tables shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.plans.datasets import PASSENGERS, TrainTest
from tabwright.plans.training import LabelledDataset
from tabwright.sources.forests import StoredForests
from tabwright.sources.tables import FEATURES, read_with_inferred_schema, read_table

ID = PASSENGERS.roles.row_id
LABEL = PASSENGERS.roles.label
CATEGORICAL = PASSENGERS.roles.categorical
NUMERIC = PASSENGERS.roles.numeric


def load_raw_passengers(spark: SparkSession, data_dir: str) -> TrainTest:
    """Load all columns of the train and test passenger tables, inferring the schema from the files."""
    return TrainTest(
        read_with_inferred_schema(spark, data_dir, "passengers_train"),
        read_with_inferred_schema(spark, data_dir, "passengers_test"),
    )


def load_train_passengers(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load the training passengers, selecting the ID and the given SQL expressions."""
    return read_table(spark, data_dir, "passengers_train").selectExpr(ID, *columns)


def load_unlabelled_passengers(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return read_table(spark, data_dir, "passengers_test").selectExpr(ID, *columns)


def passengers(spark: SparkSession, data_dir: str, *columns: str) -> TrainTest:
    return TrainTest(
        load_train_passengers(spark, data_dir, *columns),
        load_unlabelled_passengers(spark, data_dir, *columns),
    )


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_rows")


def load_labelled_features(spark: SparkSession, data_dir: str) -> LabelledDataset:
    return LabelledDataset(feature_rows(spark, data_dir), "row_id", LABEL, FEATURES)


def load_stored_forests(spark: SparkSession, data_dir: str) -> StoredForests:
    return StoredForests(read_table(spark, data_dir, "forest_nodes"), FEATURES)


def load_stored_forest(
    spark: SparkSession, data_dir: str, latest: bool = False
) -> StoredForests:
    """Load the forest with the lowest ``model_id``, or the highest if ``latest`` is true."""
    nodes_df = read_table(spark, data_dir, "forest_nodes")
    model_id = nodes_df.selectExpr(
        "max(model_id)" if latest else "min(model_id)"
    ).first()[0]
    return StoredForests(nodes_df.filter(nodes_df["model_id"] == model_id), FEATURES)
