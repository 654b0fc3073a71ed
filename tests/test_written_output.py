"""Read back and verify the tables that queries write in addition to returning a report."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tabwright.boosting.params import BoostingParams
from tabwright.plans.datasets import PASSENGERS, TrainTest
from tabwright.queries import groups, selection, targets, training
from tabwright.queries.inputs import CATEGORICAL, feature_rows
from tabwright.sources.forests import NODE_COLUMNS
from tests import brute_force
from tests.support import assert_same_rows, read_frame


def passengers(data_dir: str) -> list[pd.DataFrame]:
    return [
        read_frame(data_dir, f"passengers_{split}").set_index("passenger_id")
        for split in TrainTest._fields
    ]


def encode_key(df: pd.DataFrame, key: str) -> pd.Series:
    return df[key].map(PASSENGERS.codes[key]) if key in PASSENGERS.codes else df[key]


def read_output_tables(output_dir, raw_dfs: list[pd.DataFrame]) -> list[pd.DataFrame]:
    output_dfs = [
        pd.read_parquet(output_dir / split).set_index("passenger_id")
        for split in TrainTest._fields
    ]
    assert [sorted(output_df.index) for output_df in output_dfs] == [
        sorted(raw_df.index) for raw_df in raw_dfs
    ]
    return [
        output_df.loc[raw_df.index].astype(float)
        for output_df, raw_df in zip(output_dfs, raw_dfs)
    ]


def test_group_stats_sweep_output_matches_report_by_key(spark, odd_dir, tmp_path):
    report_df = groups.group_stats_sweep(spark, odd_dir, str(tmp_path)).toPandas()
    raw_dfs = passengers(odd_dir)
    for raw_df, output_df in zip(raw_dfs, read_output_tables(tmp_path, raw_dfs)):
        assert (
            sorted(output_df.columns) == sorted(set(report_df.feature))
            and len(output_df.columns) == 260
        )
        for (key, feature), stats_df in report_df.groupby(["key_column", "feature"]):
            np.testing.assert_allclose(
                output_df[feature],
                encode_key(raw_df, key).map(stats_df.set_index("key_value").stat_value),
            )


def test_target_encode_sweep_output_matches_report_by_key_and_fold(
    spark, odd_dir, tmp_path
):
    report_df = targets.target_encode_sweep(spark, odd_dir, str(tmp_path)).toPandas()
    raw_dfs = passengers(odd_dir)
    train_df, test_df = read_output_tables(tmp_path, raw_dfs)
    assert (
        list(train_df.columns) == list(test_df.columns)
        and len(train_df.columns) == report_df.feature.nunique() == 90
    )
    for (key, feature), encodings_df in report_df.groupby(["key_column", "feature"]):
        key_fold_index = pd.MultiIndex.from_arrays(
            [encode_key(raw_dfs[0], key), raw_dfs[0].index % 5]
        )
        np.testing.assert_allclose(
            train_df[feature],
            encodings_df.set_index(["key_value", "fold"]).train_value.reindex(
                key_fold_index
            ),
        )
        np.testing.assert_allclose(
            test_df[feature],
            encode_key(raw_dfs[1], key).map(
                encodings_df.groupby("key_value").test_value.first()
            ),
        )


def test_select_features_writes_all_rows_with_selected_columns(
    spark, odd_dir, tmp_path
):
    report_df = selection.select_features(spark, odd_dir, str(tmp_path))
    selected_features = sorted(
        row.feature for row in report_df.where("outcome = 'selected'").collect()
    )
    output_df = spark.read.parquet(str(tmp_path))
    expected_df = feature_rows(spark, odd_dir)
    assert selected_features and output_df.columns == [
        "row_id",
        "survived",
        *selected_features,
    ]
    assert (
        output_df.count() == expected_df.count()
        and output_df.exceptAll(expected_df.select(output_df.columns)).isEmpty()
    )


def test_sampled_forest_is_saved_in_stored_forest_format(spark, odd_dir, tmp_path):
    nodes_df = training.boost_fit_sampled(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path)),
        nodes_df.selectExpr("1L AS model_id", *NODE_COLUMNS[1:]),
    )


def test_training_on_saved_one_hot_table_matches_brute_force(spark, odd_dir, tmp_path):
    predictions_df = training.train_on_one_hot_table(
        spark, odd_dir, str(tmp_path)
    ).toPandas()
    raw_dfs = passengers(odd_dir)
    output_dfs = read_output_tables(tmp_path, raw_dfs)
    params = BoostingParams(tree_height=3)
    features = list(output_dfs[1].columns)
    tree_samples = [(np.ones(len(raw_dfs[0]), bool), features)] * params.epoch
    trees = brute_force.boost(
        output_dfs[0][features].reset_index(drop=True),
        raw_dfs[0].survived.to_numpy(),
        params,
        tree_samples,
    )
    for split, raw_df, output_df in zip(TrainTest._fields, raw_dfs, output_dfs):
        split_predictions_df = (
            predictions_df[predictions_df.dataset == split]
            .set_index("passenger_id")
            .loc[raw_df.index]
        )
        expected_one_hot = np.array(
            [
                raw_df[key] == value
                for key in CATEGORICAL
                for value in sorted(raw_dfs[0][key].dropna().unique())
            ]
        )
        assert (output_df[features[2:]].to_numpy() == expected_one_hot.T).all() and (
            np.stack(split_predictions_df.cells) == expected_one_hot.T
        ).all()
        assert list(map(list, split_predictions_df.hot_columns)) == [
            np.array(features[2:])[mask].tolist() for mask in expected_one_hot.T
        ]
        margins = [
            sum(brute_force.leaf_value(tree, row) for tree in trees)
            for row in output_df.to_dict("records")
        ]
        np.testing.assert_allclose(
            split_predictions_df.probability, 1 / (1 + np.exp(-0.3 * np.array(margins)))
        )
