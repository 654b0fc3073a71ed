"""Queries that compute group-level aggregate features for passengers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.derive import cross_name, recode
from tabwright.functions.sql import quote
from tabwright.functions.statistics import (
    DERIVED_STAT_TEMPLATES,
    DERIVED_STAT_INPUTS,
    StatisticsSpec,
    feature_name,
)
from tabwright.operators.group_stats import (
    GroupStatistics,
    GroupStatisticsSweep,
    KeyMeanEstimator,
)
from tabwright.operators.summaries import estimate_summaries
from tabwright.plans.datasets import PASSENGERS
from tabwright.queries.inputs import (
    CATEGORICAL,
    ID,
    NUMERIC,
    passengers,
    load_train_passengers,
)
from tabwright.sources.workspace import make_unique_path

NUMERIC_STATS = ("mean", "var", "max", "min", "skew", "median", "q1", "q2")
CATEGORICAL_STATS = (
    "mean",
    "var",
    "max",
    "min",
    "median",
    "q1",
    "q2",
    "count",
    "nunique",
)
CODED_CATEGORIES = [
    (
        f"{recode(column, PASSENGERS.codes[column])} AS {column}"
        if column in PASSENGERS.codes
        else column
    )
    for column in CATEGORICAL
]


def alias_statistics(
    column: str,
    keys: Sequence[str],
    stats: Sequence[str],
    alias_template: str,
    suffix: str = "",
) -> list[str]:
    """Build select expressions for the given statistics of ``column``, aliased using ``alias_template``."""
    return [
        f"{quote(feature_name(column, cross_name(keys), stat) + suffix)} AS {alias_template.format(stat)}"
        for stat in stats
    ]


def _add_group_statistics(
    spark: SparkSession, data_dir: str, keys: Sequence[str], spec: StatisticsSpec
) -> DataFrame:
    train_df = load_train_passengers(spark, data_dir, *keys, *spec.columns)
    return GroupStatistics(keys, spec, ID).fit(train_df).transform(train_df)


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add exact fare and parch statistics by ticket, a skewed key with many tiny groups and a few huge ones."""
    keys = ["ticket"]
    return _add_group_statistics(
        spark, data_dir, keys, StatisticsSpec(["fare"], ["parch"])
    ).selectExpr(
        ID,
        *alias_statistics("fare", keys, NUMERIC_STATS, "fare_ticket_{}"),
        *alias_statistics("parch", keys, CATEGORICAL_STATS, "parch_ticket_{}"),
    )


def group_named_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add non-default aggregates, selected by name, for each passenger's ticket."""
    fare_stats = ("sum", "std", "sem", "kurt", "idxmin", "idxmax")
    parch_stats = ("first", "last", "size", "any", "all")
    spec = StatisticsSpec(["fare"], ["parch"], fare_stats, parch_stats, quartiles=False)
    return _add_group_statistics(spark, data_dir, ["ticket"], spec).drop(
        "ticket", *spec.columns
    )


def group_stats_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add exact age and sibsp statistics grouped by class, sex and port."""
    keys = ["pclass", "sex", "embarked"]
    return _add_group_statistics(
        spark, data_dir, keys, StatisticsSpec(["age"], ["sibsp"])
    ).selectExpr(
        ID,
        *alias_statistics("age", keys, NUMERIC_STATS, "age_{}"),
        *alias_statistics("sibsp", keys, CATEGORICAL_STATS, "sibsp_{}"),
    )


def group_stats_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add fare statistics by sibsp, plus dispersion measures and ratios and differences against the key value."""
    features_df = _add_group_statistics(
        spark,
        data_dir,
        ["sibsp"],
        StatisticsSpec(["fare"], numeric_stats=(), extension="key"),
    )
    return features_df.selectExpr(
        ID,
        *alias_statistics(
            "fare", ["sibsp"], [*DERIVED_STAT_INPUTS, *DERIVED_STAT_TEMPLATES], "{}"
        ),
    )


def group_deviation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how each passenger's fare deviates from the mean and median fare for their ticket."""
    features_df = _add_group_statistics(
        spark,
        data_dir,
        ["ticket"],
        StatisticsSpec(["fare"], numeric_stats=(), extension="value"),
    )
    return features_df.selectExpr(
        ID,
        *alias_statistics(
            "fare", ["ticket"], ["dive1", "dive2", "minus1", "minus2", "norm"], "{}"
        ),
    )


def group_stats_fit_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-ticket age statistics on the training set and join them to all passengers; ``seen`` flags a match."""
    data = passengers(spark, data_dir, "ticket", "age")
    model = GroupStatistics(
        ["ticket"], StatisticsSpec(["age"], numeric_stats=(*NUMERIC_STATS, "count"))
    ).fit(data.train)
    return model.transform(data.stacked()).selectExpr(
        "dataset",
        ID,
        "age_ticket_count IS NOT NULL AS seen",
        *alias_statistics("age", ["ticket"], NUMERIC_STATS, "age_ticket_{}"),
    )


def group_stats_sweep(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write 260 group statistics per passenger across all categorical keys, and return the fitted values."""
    data = passengers(spark, data_dir, *NUMERIC, *CODED_CATEGORIES)
    model = GroupStatisticsSweep(CATEGORICAL, NUMERIC, CATEGORICAL).fit(data.train)
    features = data.spread(ID).map(
        lambda df: model.transform(df).drop(*NUMERIC, *CATEGORICAL)
    )
    features.write(output or make_unique_path(spark, "group-sweep"))
    return model.entries(model.count_rows(data.test, {"n": "count(1)"})).selectExpr(
        "key_column",
        "key_value",
        "feature",
        "value AS stat_value",
        "coalesce(n, 0) AS n_test_rows",
    )


def transfer_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join per-cabin means from the training set to the test passengers."""
    columns = ["age", "fare", "sibsp", "parch"]
    data = passengers(spark, data_dir, "cabin", *columns)
    return (
        KeyMeanEstimator(["cabin"], columns)
        .fit(data.train)
        .transform(data.test.select(ID, "cabin"))
        .drop("cabin")
    )


def approx_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fare quartiles and distinct ticket counts per class and port using sketches."""
    keys = ["pclass", "embarked"]
    return estimate_summaries(
        load_train_passengers(spark, data_dir, *keys, "fare", "ticket"),
        keys,
        ["fare"],
        ["ticket"],
    )
