from __future__ import annotations

from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tabwright.operators import sampling
from tabwright.operators.sampling import (
    assign_folds,
    assign_splits,
    compute_sample_size,
    sample_tree_features,
)
from tabwright.queries import sampling as queries
from tests.support import get_physical_plan, collect_tuples


@pytest.mark.parametrize("n", [0, 1, 4, 13, 5003])
def test_fold_and_split_sizes_are_exact(spark, n):
    rows = assign_splits(assign_folds(spark.range(-3, n - 3), "id"), "id").collect()
    assert Counter(row.fold for row in rows) == Counter(i % 5 for i in range(n))
    assert Counter(row["split"] for row in rows) == Counter(
        train=n * 8 // 10, validation=n // 10, test=n - n * 8 // 10 - n // 10
    )


def test_multi_pass_search_assigns_same_folds(spark, monkeypatch):
    expected = collect_tuples(assign_folds(spark.range(3001), "id"), "id")
    monkeypatch.setattr(sampling, "_BITS_PER_PASS", 3)
    monkeypatch.setattr(sampling, "_KEYS_IN_LAST_PASS", 4)
    assert collect_tuples(assign_folds(spark.range(3001), "id"), "id") == expected


def test_folds_depend_only_on_ids_and_seed(spark):
    df = spark.range(400).selectExpr("concat('row ', id) AS id")
    folds = collect_tuples(assign_folds(df, "id"), "id")
    assert collect_tuples(assign_folds(df.repartition(7), "id"), "id") == folds
    assert collect_tuples(assign_folds(df, "id", seed=1), "id") != folds


def test_folds_are_randomized_without_shuffle_exchange(spark, medium_dir):
    result = queries.assign_folds(spark, medium_dir)
    folds = [fold for _, fold in collect_tuples(result, "passenger_id")]
    assert np.mean([a == b for a, b in pairwise(folds)]) == pytest.approx(0.2, abs=0.02)
    assert "Exchange" not in get_physical_plan(result)


def test_splits_are_independent_of_id_order(spark, medium_dir):
    in_train = np.array(
        [
            split == "train"
            for *_, split in collect_tuples(
                queries.split_train_val_test(spark, medium_dir), "row_id"
            )
        ]
    )
    assert [half.mean() for half in np.array_split(in_train, 2)] == pytest.approx(
        [0.8, 0.8], abs=0.03
    )


def test_tree_subsamples_have_exact_size_and_are_independent(spark, medium_dir):
    samples = queries.subsample_per_tree(spark, medium_dir).toPandas()
    n_rows = spark.read.parquet(f"{medium_dir}/feature_rows.parquet").count()
    row_ids_per_tree = [set(sample.row_id) for _, sample in samples.groupby("tree_no")]
    assert len(samples) == sum(map(len, row_ids_per_tree)) == 10 * (n_rows // 4)
    assert all(
        len(a) == len(b) and 0.18 < len(a & b) / len(a) < 0.32
        for a, b in combinations(row_ids_per_tree, 2)
    )
    feature_subsets = set(map(tuple, samples.features))
    assert len(feature_subsets) == 10
    assert all(
        list(subset) == sorted(set(subset)) and len(subset) == 15
        for subset in feature_subsets
    )


def test_sample_size_and_uniform_feature_sampling():
    assert compute_sample_size(100, 0.29) == 29
    assert len(sample_tree_features(["a", "b"], 1, 0.1, seed=0)) == 1
    counts = Counter(
        name
        for tree_no in range(2000)
        for name in sample_tree_features("abcd", tree_no, 0.25, seed=0)
    )
    assert all(430 < count < 570 for count in counts.values())
