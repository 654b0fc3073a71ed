"""Target encoding queries. Folds are assigned deterministically as the passenger id modulo 5."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.statistics import StatisticsSpec
from tabwright.operators.target_encoding import (
    SUFFIX,
    TargetEncoder,
    TargetEncoderSweep,
    build_leakage_report,
)
from tabwright.plans.datasets import TrainTest
from tabwright.queries.groups import (
    CODED_CATEGORIES,
    CATEGORICAL_STATS,
    NUMERIC_STATS,
    alias_statistics,
)
from tabwright.queries.inputs import (
    CATEGORICAL,
    ID,
    LABEL,
    load_train_passengers,
    load_unlabelled_passengers,
)
from tabwright.sources.workspace import make_unique_path

LABEL_STATISTICS = StatisticsSpec(categorical=[LABEL])


def _read_passengers_with_folds(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return load_train_passengers(
        spark, data_dir, f"INT(pmod({ID}, 5)) AS fold", *columns
    )


def target_encode_oof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the ticket column with nine out-of-fold label statistics."""
    df = _read_passengers_with_folds(spark, data_dir, "ticket", LABEL)
    encoded_df = TargetEncoder(["ticket"], LABEL_STATISTICS).fit(df).transform(df)
    return encoded_df.selectExpr(
        ID,
        "fold",
        *alias_statistics(LABEL, ["ticket"], CATEGORICAL_STATS, "{}_kfold", SUFFIX),
    )


def target_encode_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each test passenger with the mean out-of-fold statistics of the training rows with the same ticket."""
    model = TargetEncoder(["ticket"], LABEL_STATISTICS).fit(
        _read_passengers_with_folds(spark, data_dir, "ticket", LABEL)
    )
    encoded_df = model.transform(load_unlabelled_passengers(spark, data_dir, "ticket"))
    return encoded_df.selectExpr(
        ID, *alias_statistics(LABEL, ["ticket"], CATEGORICAL_STATS, "{}_kfold", SUFFIX)
    )


def target_encode_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode train and test with the label mean, variance and count per (pclass, sex, sibsp, embarked) key."""
    keys = ["pclass", "sex", "sibsp", "embarked"]
    stats = ["mean", "var", "count"]
    data = TrainTest(
        _read_passengers_with_folds(spark, data_dir, *keys, LABEL),
        load_unlabelled_passengers(spark, data_dir, *keys),
    )
    model = TargetEncoder(
        keys,
        StatisticsSpec(categorical=[LABEL], categorical_stats=stats, quartiles=False),
    ).fit(data.train)
    return (
        data.map(model.transform)
        .stacked()
        .selectExpr(
            "dataset", ID, *alias_statistics(LABEL, keys, stats, "{}_kfold", SUFFIX)
        )
    )


def target_encode_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the sibsp column with exact out-of-fold statistics of a continuous target (fare)."""
    df = _read_passengers_with_folds(spark, data_dir, "sibsp", "fare")
    encoded_df = (
        TargetEncoder(["sibsp"], StatisticsSpec(["fare"]), binary=False)
        .fit(df)
        .transform(df)
    )
    return encoded_df.selectExpr(
        ID,
        "fold",
        *alias_statistics("fare", ["sibsp"], NUMERIC_STATS, "{}_kfold", SUFFIX),
    )


def target_encode_sweep(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the 90 extended encodings of the categorical keys for train and test, and return the fitted values."""
    data = TrainTest(
        _read_passengers_with_folds(spark, data_dir, LABEL, *CODED_CATEGORIES),
        load_unlabelled_passengers(spark, data_dir, *CODED_CATEGORIES),
    )
    model = TargetEncoderSweep(
        CATEGORICAL, StatisticsSpec(categorical=[LABEL], extension="key")
    ).fit(data.train)
    features = data.spread(ID).map(
        lambda df: model.transform(df).drop("fold", LABEL, *CATEGORICAL)
    )
    features.write(output or make_unique_path(spark, "target-sweep"))
    fold_counts = model.by_fold.count_rows(data.train, {"n": "count(1)"})
    train_encodings_df = (
        model.by_fold.entries(fold_counts, "right")
        .filter("key_value IS NOT NULL")
        .withColumnRenamed("value", "train_value")
    )
    encodings_df = train_encodings_df.join(
        model.by_key.entries(), ["key_column", "key_value", "feature"], "left"
    )
    return encodings_df.selectExpr(
        "key_column",
        "key_value",
        "fold",
        "feature",
        "train_value",
        "value AS test_value",
    )


def target_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure target leakage for six candidate keys by comparing in-sample and out-of-fold mean encodings."""
    keys = ["pclass", "sex", "embarked", "cabin", "ticket", "full_name"]
    return build_leakage_report(
        _read_passengers_with_folds(spark, data_dir, LABEL, *keys), keys, LABEL
    )
