from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline

from tabwright.functions.statistics import SUPPORTED_STATS, StatisticsSpec
from tabwright.operators.group_stats import (
    GroupStatistics,
    GroupStatisticsSweep,
    KeyMeanEstimator,
)
from tabwright.operators.reshape import select, with_columns
from tabwright.operators.target_encoding import TargetEncoder, TargetEncoderSweep
from tabwright.queries.groups import approx_group_stats
from tabwright.queries.inputs import passengers, load_train_passengers
from tabwright.sources.workspace import create_local_dataframe
from tests.support import assert_same_rows, read_frame, collect_tuples

EVERY_STAT = sorted(SUPPORTED_STATS)
LABEL_MEAN = StatisticsSpec(
    categorical=["y"], categorical_stats=["mean"], quartiles=False
)


@pytest.fixture
def folded(spark, odd_dir):
    return load_train_passengers(
        spark,
        odd_dir,
        "INT(pmod(passenger_id, 5)) AS fold",
        "survived",
        "ticket",
        "pclass",
        "parch",
    )


def test_group_statistics_on_small_groups(spark):
    groups = {1: [1, 2, 4, 9], 2: [5], 3: [3, 7], 4: [2, 2, 2], 5: [None], None: [1]}
    df = create_local_dataframe(
        spark,
        [(key, x) for key, values in groups.items() for x in values],
        "k int, x int",
    )
    stats = ["mean", "var", "skew", "median", "count", "nunique", "sum"]
    result = (
        GroupStatistics(["k"], StatisticsSpec(["x"], numeric_stats=stats))
        .fit(df)
        .transform(df.select("k").distinct())
    )
    assert collect_tuples(result, "k") == [
        (None, *[None] * 9),
        (
            1,
            4,
            pytest.approx(12.666667),
            pytest.approx(1.330938),
            3,
            4,
            4,
            16,
            1.75,
            5.25,
        ),
        (2, 5, None, None, 5, 1, 1, 5, 5, 5),
        (3, 5, 8, None, 5, 2, 2, 10, 4, 6),
        (4, 2, 0, 0, 2, 3, 1, 6, 2, 2),
        (5, None, None, None, None, 0, 0, 0, None, None),
    ]


def test_group_statistics_selected_by_name(spark):
    groups = {1: [4, 9, 1, 2], 2: [None, 0, 0, 0, 0, None], 3: [None], 4: [7, 0, 7]}
    pairs = [(key, x) for key, values in groups.items() for x in values]
    df = create_local_dataframe(
        spark, [(i, *pair) for i, pair in enumerate(pairs)], "id bigint, k int, x int"
    )
    stats = ["sem", "kurt", "idxmin", "idxmax", "first", "last", "size", "any", "all"]
    spec = StatisticsSpec(["x"], numeric_stats=stats, quartiles=False)
    assert collect_tuples(
        GroupStatistics(["k"], spec, "id").fit(df).transform(df.select("k").distinct()),
        "k",
    ) == [
        (1, pytest.approx(1.779513), pytest.approx(1.5), 2, 1, 4, 2, 4, True, True),
        (2, 0, 0, 5, 5, 0, 0, 6, False, False),
        (3, None, None, None, None, None, None, 1, False, True),
        (4, pytest.approx(7 / 3), None, 12, 11, 7, 7, 3, True, False),
    ]
    with pytest.raises(ValueError, match="need a row id"):
        GroupStatistics(["k"], spec).fit(df)


def test_composite_keys_containing_separator_do_not_collide(spark):
    df = create_local_dataframe(
        spark, [("a&b", "c", 1), ("a", "b&c", 3)], "p string, q string, x int"
    )
    result = (
        GroupStatistics(["p", "q"], StatisticsSpec(categorical=["x"]))
        .fit(df)
        .transform(df)
    )
    assert collect_tuples(select(result, "x", "x_p&q_mean"), "x") == [
        (1, 1.0),
        (3, 3.0),
    ]


def test_group_statistics_sweep_matches_per_key_estimators(spark, odd_dir):
    train, test = passengers(spark, odd_dir, "fare", "pclass", "parch")
    expected = test = test.drop("fare")
    for key, other in (("pclass", "parch"), ("parch", "pclass")):
        expected = (
            GroupStatistics([key], StatisticsSpec(["fare"], [other]))
            .fit(train)
            .transform(expected)
        )
    assert_same_rows(
        GroupStatisticsSweep(["pclass", "parch"], ["fare"], ["pclass", "parch"])
        .fit(train)
        .transform(test),
        expected,
    )


def test_rows_without_fold_get_mean_out_of_fold_encoding(spark):
    values = [
        ("A", 0, 1),
        ("A", 0, 1),
        ("A", 1, 0),
        ("B", 0, 1),
        ("B", 1, 0),
        ("C", 1, 1),
    ]
    train = create_local_dataframe(
        spark,
        [(i, *row) for i, row in enumerate(values)],
        "id int, k string, fold int, y int",
    )
    model = Pipeline(stages=[TargetEncoder(["k"], LABEL_MEAN, n_folds=2)]).fit(train)
    assert [
        row.y_k_mean_kfold for row in model.transform(train).orderBy("id").collect()
    ] == [0, 0, 1, 0, 1, None]
    test = create_local_dataframe(spark, [["A"], ["B"], ["C"], ["D"]], "k string")
    assert collect_tuples(model.transform(test), "k") == [
        ("A", pytest.approx(1 / 3)),
        ("B", 0.5),
        ("C", None),
        ("D", None),
    ]


def test_key_mean_of_constant_feature_is_exact(spark):
    train = spark.range(3).selectExpr("'a' AS k", "0.1D AS x")
    assert collect_tuples(
        KeyMeanEstimator(["k"], ["x"]).fit(train).transform(train.select("k").limit(1))
    ) == [("a", 3, 0.1)]


def test_target_encoding_does_not_leak_in_fold_labels(folded):
    encoder = TargetEncoder(["ticket"], StatisticsSpec(categorical=["survived"]))
    flipped = with_columns(folded, {"survived": "IF(fold = 2, 1 - survived, survived)"})
    assert_same_rows(
        *(
            encoder.fit(df).transform(folded.filter("fold = 2"))
            for df in (folded, flipped)
        )
    )


def test_binary_target_encoding_matches_general_implementation(folded):
    spec = StatisticsSpec(categorical=["survived"], categorical_stats=EVERY_STAT)
    models = [
        TargetEncoder(["ticket"], spec, binary=binary).fit(folded)
        for binary in (True, False)
    ]
    for df in (folded, folded.drop("fold")):
        assert_same_rows(*(model.transform(df) for model in models))


def test_target_encoder_sweep_matches_per_key_encoders(folded):
    spec = StatisticsSpec(categorical=["survived"])
    keys = ["pclass", "ticket"]
    sweep_model = TargetEncoderSweep(keys, spec).fit(folded)
    per_key_model = Pipeline(stages=[TargetEncoder([key], spec) for key in keys]).fit(
        folded
    )
    for df in (folded, folded.drop("fold")):
        assert_same_rows(sweep_model.transform(df), per_key_model.transform(df))


def test_target_encoder_rejects_invalid_configurations(folded):
    with pytest.raises(ValueError, match="leak"):
        TargetEncoder(
            ["pclass"], StatisticsSpec(categorical=["survived"], extension="value")
        ).fit(folded)
    with pytest.raises(ValueError, match="exactly one key"):
        TargetEncoder(
            ["pclass", "parch"],
            StatisticsSpec(categorical=["survived"], extension="key"),
        ).fit(folded)
    with pytest.raises(Exception, match="from 0 to 2"):
        TargetEncoder(
            ["pclass"], StatisticsSpec(categorical=["survived"]), n_folds=3
        ).fit(folded).transform(folded)
    with pytest.raises(Exception, match="label parch"):
        TargetEncoder(["pclass"], StatisticsSpec(categorical=["parch"])).fit(
            folded
        ).transform(folded)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_approx_group_stats_are_within_error_bounds(spark, request, folder):
    folder = request.getfixturevalue(folder)
    groups = dict(
        list(read_frame(folder, "passengers_train").groupby(["pclass", "embarked"]))
    )
    result = approx_group_stats(spark, folder).collect()
    assert {(row.pclass, row.embarked) for row in result} == set(groups)
    for row in result:
        group = groups[row.pclass, row.embarked]
        fares = group.fare.dropna()
        n_tickets = group.ticket.nunique()
        assert row.fare_count == len(fares)
        assert abs(row.ticket_nunique - n_tickets) <= max(2, 0.05 * n_tickets)
        for quantile, estimate in (
            (0.25, row.fare_q1),
            (0.5, row.fare_median),
            (0.75, row.fare_q2),
        ):
            assert (estimate is None) == fares.empty
            assert (
                fares.empty
                or np.mean(fares < estimate) - 0.01
                <= quantile
                <= np.mean(fares <= estimate) + 0.01
            )
