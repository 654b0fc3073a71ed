"""Tests on small inputs with hand-computed expected results."""

from __future__ import annotations

import math
from dataclasses import astuple

import pytest

from tabwright.boosting.importance import compute_feature_importance
from tabwright.boosting.params import BoostingParams
from tabwright.boosting.prediction import leaf_statistics
from tabwright.operators.imputation import fill_by_correlated_order
from tabwright.operators.target_encoding import build_leakage_report
from tabwright.plans.tuning import analyze_trials, best_and_worst_trials
from tabwright.sources.forests import load_forests
from tabwright.sources.tables import SCHEMAS
from tabwright.sources.workspace import create_local_dataframe
from tests.support import collect_tuples


@pytest.fixture
def log(spark):
    trials = [
        (1, 10, 3.0, math.nan),
        (2, 20, 2.0, 0.4),
        (3, 30, 1.0, 0.8),
        (4, 30, 1.0, 0.8),
    ]
    rows = [
        (
            trial_id,
            7,
            None,
            *astuple(BoostingParams(epoch, gamma=gamma)),
            1.0,
            None,
            acc,
            None,
            None,
            None,
        )
        for trial_id, epoch, gamma, acc in [*trials, trials[1]]
    ]
    return create_local_dataframe(spark, rows, SCHEMAS["trial_log"])


def test_best_and_worst_trials(log):
    result_df = best_and_worst_trials(log, k=2).select(
        "side", "place", "trial_id", "acc"
    )
    expected = [
        ("best", 1, 3, 0.8),
        ("best", 2, 4, 0.8),
        ("worst", 4, 2, 0.4),
        ("worst", 5, 1, 0.0),
    ]
    assert collect_tuples(result_df, "place") == expected


def test_accuracy_correlates_positively_with_epoch_and_negatively_with_gamma(
    spark, log, tmp_path
):
    correlations = {
        row.column_name: row
        for row in analyze_trials(log, str(tmp_path)).filter("metric = 'acc'").collect()
    }
    assert [correlations[name].r for name in ("epoch", "gamma", "cover")] == [
        pytest.approx(1),
        pytest.approx(-1),
        None,
    ]
    assert [correlations[name].place for name in ("acc", "epoch", "gamma")] == [1, 2, 3]
    assert spark.read.parquet(f"{tmp_path}/correlations").count() == 12 * 12


def test_leaf_statistics_and_feature_importance_for_two_stumps(spark):
    # After the first tree, rows in the left leaf have p = 1/2 and rows in the right leaf have p = 3/4.
    nodes = [
        (1, 1, 1, "a", 0.0, 0.0),
        (1, 1, 2, None, None, 0.0),
        (1, 1, 3, None, None, math.log(3)),
    ]
    nodes += [
        (1, 2, 1, "b", 9.0, 0.0),
        (1, 2, 2, None, None, 0.0),
        (1, 2, 3, None, None, 0.0),
    ]
    nodes = create_local_dataframe(spark, nodes, SCHEMAS["forest_nodes"])
    df = create_local_dataframe(
        spark, [(0, 0, 0), (0, 1, 0), (1, 0, 1), (1, 1, 1)], "a int, b int, y int"
    )
    leaf_stats_df = leaf_statistics(
        df, load_forests(nodes, ["a", "b"], learning_rate=1.0), "y"
    )
    assert collect_tuples(leaf_stats_df, "tree_no", "node_no") == [
        pytest.approx(leaf, rel=1e-4)
        for leaf in [
            (1, 1, 2, 2, -1, 0.5, -2 / 3),
            (1, 1, 3, 2, 1, 0.5, 2 / 3),
            (1, 2, 2, 4, -0.5, 0.875, -4 / 15),
        ]
    ]
    assert collect_tuples(
        compute_feature_importance(leaf_stats_df, nodes, ["c", "b", "a"]), "place"
    ) == [
        (1, "a", 1, 4, 1.0, pytest.approx(4 / 3, rel=1e-4), 1),
        (1, "b", 1, 4, pytest.approx(0.875), 0.0, 2),
        (1, "c", 0, 0, 0.0, 0.0, 3),
    ]


def test_imputation_orders_by_most_correlated_column_without_nulls(spark):
    rows = [
        (0, 1, 5, 1, 10.0),
        (1, 4, 1, 4, 40.0),
        (2, 2, 9, None, None),
        (3, 3, 7, 3, 30.0),
        (4, 5, 2, 5, None),
    ]
    df = create_local_dataframe(
        spark, rows, "id int, steady int, noise int, gappy int, x double"
    )
    imputed_df, order_column = fill_by_correlated_order(
        df, "x", "id", ["gappy", "noise", "steady", "x"]
    )
    assert order_column == "steady"
    assert collect_tuples(
        imputed_df.filter("donor_id IS NOT NULL").select("id", "x", "donor_id"), "id"
    ) == [(2, 30, 3), (4, 40, 1)]


def test_naive_target_encoding_leaks_but_out_of_fold_encoding_does_not(spark):
    labels_by_key = {"a": (0, 0), "b": (1, 1), "c": (0, 1), "d": (1, 0), "alone": (1,)}
    rows = [
        (key, fold, label)
        for key, labels in labels_by_key.items()
        for fold, label in enumerate(labels)
    ]
    report_df = build_leakage_report(
        create_local_dataframe(spark, rows, "k string, fold int, y int"), ["k"], "y"
    )
    assert collect_tuples(report_df) == [
        ("k", 5, 8, pytest.approx(math.sqrt(0.5)), 0.0)
    ]
