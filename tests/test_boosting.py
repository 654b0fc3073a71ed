from __future__ import annotations

import gc
import shutil
import tracemalloc
import weakref
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from tabwright.boosting import blocks, candidates, cuts, histograms, trainer
from tabwright.boosting.classifier import BoostedTreesClassifier
from tabwright.boosting.forest import Node, Tree
from tabwright.boosting.params import BoostingParams
from tabwright.boosting.prediction import learning_curves, predict
from tabwright.boosting.trainer import FitSpec, fit_forest, fit_forests
from tabwright.operators.sampling import subsample
from tabwright.plans.training import LabelledDataset, cross_validate
from tabwright.queries import forests
from tabwright.queries.inputs import feature_rows
from tabwright.sources import forests as forest_tables
from tabwright.sources.tables import FEATURES, table_path
from tabwright.sources.workspace import create_local_dataframe
from tests import brute_force
from tests.support import (
    assert_same_rows,
    close,
    get_physical_plan,
    read_frame,
    collect_tuples,
)

STUMP_PARAMS = BoostingParams(epoch=1, tree_height=1, feature_ratio=1, sample_ratio=1)
SAMPLED_PARAMS = BoostingParams(
    epoch=3, tree_height=3, feature_ratio=0.3, sample_ratio=0.7
)
PRUNED_PARAMS = BoostingParams(2, 0.0, 1.5, 6.0, 0.1, 13, 4, 0.5, 1.0)


@pytest.fixture
def four_rows(spark):
    return create_local_dataframe(
        spark, [(1, 0), (2, 0), (3, 1), (4, 1)], "x int, y int"
    )


def assert_matches_brute_force(rows, forest, params):
    pdf = rows.toPandas()
    sampled_pdf = subsample(
        rows,
        "row_id",
        FEATURES,
        params.epoch,
        params.sample_ratio,
        params.feature_ratio,
    ).toPandas()
    tree_samples = [
        (pdf.row_id.isin(sample.row_id).to_numpy(), list(sample.features.iloc[0]))
        for _, sample in sampled_pdf.groupby("tree_no")
    ]
    expected = brute_force.boost(
        pdf[list(FEATURES)].astype(float), pdf.survived.to_numpy(), params, tree_samples
    )
    for tree, expected_nodes in zip(forest.trees.values(), expected, strict=True):
        assert {node_id: tuple(node) for node_id, node in tree.nodes.items()} == {
            node_id: tuple(close(field, rel=1e-9) for field in node)
            for node_id, node in expected_nodes.items()
        }


def test_stump_has_expected_split_predictions_and_learning_curve(four_rows):
    forest = fit_forest(four_rows, "x", "y", FitSpec(["x"], STUMP_PARAMS))
    assert forest.trees[1].nodes[1][3:] == ("x", 2.0, pytest.approx(1.333324))
    assert [
        row.probability for row in predict(four_rows, forest).collect()
    ] == pytest.approx([0.450166] * 2 + [0.549834] * 2)
    assert collect_tuples(learning_curves(four_rows, {7: forest}, "y")) == [
        pytest.approx((7, 1, 0.598139, 1.196279, 1.0), rel=1e-5)
    ]


def test_probability_defaults_to_half_without_trees_splits_or_rows(four_rows):
    fit_specs = [
        FitSpec(["x"], replace(STUMP_PARAMS, epoch=0)),
        FitSpec(["x"], replace(STUMP_PARAMS, tree_height=0)),
        FitSpec(["x"], STUMP_PARAMS, among="x > 9"),
    ]
    for spec_index, forest in fit_forests(four_rows, "x", "y", fit_specs):
        assert [len(tree.nodes) for tree in forest.trees.values()] == (
            [1] if spec_index else []
        )
        assert (
            collect_tuples(
                predict(four_rows, forest).select("probability", "prediction")
            )
            == [(0.5, 0)] * 4
        )


def test_jointly_fitted_models_match_brute_force(spark, odd_dir):
    df = feature_rows(spark, odd_dir)
    fit_specs = [
        FitSpec(FEATURES, SAMPLED_PARAMS),
        FitSpec(FEATURES, PRUNED_PARAMS),
        FitSpec(FEATURES, SAMPLED_PARAMS, among="row_id % 3 = 0"),
    ]
    results = list(fit_forests(df, "row_id", "survived", fit_specs))
    assert [spec_index for spec_index, _ in results] == [1, 0, 2]
    for spec_index, forest in results:
        assert_matches_brute_force(
            df.where(fit_specs[spec_index].among), forest, fit_specs[spec_index].params
        )


def test_splits_stay_exact_with_tiny_histograms_from_many_tasks(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(cuts, "BUCKETS_PER_PASS", 1)
    monkeypatch.setattr(blocks, "CELLS_PER_TASK", 4000)
    monkeypatch.setattr(trainer, "TREES_PER_CHECKPOINT", 1)
    df = feature_rows(spark, odd_dir).repartition(3)
    params = replace(SAMPLED_PARAMS, quantiles=9)
    assert_matches_brute_force(
        df, fit_forest(df, "row_id", "survived", FitSpec(FEATURES, params)), params
    )


def test_cut_tolerance_reduces_passes_and_keeps_sums_exact(spark, monkeypatch):
    monkeypatch.setattr(cuts, "BUCKETS_PER_PASS", 64)
    df = spark.range(20_000).selectExpr("id", "INT(id >= 10000) AS y")
    original_gather = cuts.gather
    gather_calls = []
    monkeypatch.setattr(
        cuts,
        "gather",
        lambda *args: gather_calls.append(args) or original_gather(*args),
    )
    nodes = (
        fit_forest(df, "id", "y", FitSpec(["id"], STUMP_PARAMS, cut_tolerance=0.2))
        .trees[1]
        .nodes
    )
    assert len(gather_calls) == 1
    assert (
        nodes[2].n_rows == nodes[1].split_value + 1 == pytest.approx(10_000, abs=4_000)
    )
    assert (
        fit_forest(df, "id", "y", FitSpec(["id"], STUMP_PARAMS))
        .trees[1]
        .nodes[1]
        .split_value
        == 10_000
    )


def test_fit_recovers_from_cache_eviction(spark, odd_dir, monkeypatch):
    original_gather = cuts.gather

    def gather_after_eviction(*args):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return original_gather(*args)

    monkeypatch.setattr(cuts, "gather", gather_after_eviction)
    df = feature_rows(spark, odd_dir)
    params = replace(SAMPLED_PARAMS, epoch=2, tree_height=2)
    assert_matches_brute_force(
        df, fit_forest(df, "row_id", "survived", FitSpec(FEATURES, params)), params
    )


def test_fit_unpersists_cached_dataframes(spark, four_rows):
    fit_forest(four_rows, "x", "y", FitSpec(["x"], STUMP_PARAMS))
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_rejects_invalid_labels_and_parameters(four_rows):
    with pytest.raises(Exception, match="must be 0 or 1"):
        fit_forest(four_rows, "x", "x", FitSpec(["y"], STUMP_PARAMS))
    for invalid_params in (
        {"depth": 3},
        {"epoch": 2.5},
        {"sample_ratio": 0},
        {"tree_height": 31},
        {"gamma": -1},
    ):
        with pytest.raises(ValueError):
            BoostingParams.from_mapping(invalid_params)


def test_save_and_load_preserve_predictions(spark, odd_dir, tmp_path, monkeypatch):
    df = feature_rows(spark, odd_dir)
    forest = fit_forest(
        df, "row_id", "survived", FitSpec(FEATURES, replace(SAMPLED_PARAMS, epoch=2))
    )
    nodes_df = forest_tables.save_forest(
        spark, forest, str(tmp_path / "forest"), model_id=5
    )
    loaded_forest = forest_tables.load_forests(nodes_df, FEATURES)[5]
    assert_same_rows(
        *(
            predict(df, model).select("row_id", "probability")
            for model in (forest, loaded_forest)
        ),
        tolerance=0,
    )
    monkeypatch.setattr(forest_tables, "NODES_PER_LOAD", 3)
    batched_scores_df = forest_tables.StoredForests(
        nodes_df, FEATURES
    ).with_only_forest(predict, df)
    assert_same_rows(
        *(
            scores_df.drop(*FEATURES)
            for scores_df in (batched_scores_df, predict(df, forest))
        ),
        tolerance=1e-12,
    )


def test_loading_forests_in_batches_preserves_predictions(spark, odd_dir, monkeypatch):
    expected_df = forests.boost_predict(spark, odd_dir)
    monkeypatch.setattr(forest_tables, "NODES_PER_LOAD", 90)
    assert_same_rows(forests.boost_predict(spark, odd_dir), expected_df)


@pytest.mark.parametrize(
    "query", [forests.boost_predict, forests.learning_curve, forests.leaf_statistics]
)
def test_forests_exceeding_node_limit_are_split_into_batches(
    spark, odd_dir, monkeypatch, query
):
    expected_df = query(spark, odd_dir)
    original_load = forest_tables.load_forests
    batch_sizes = []
    monkeypatch.setattr(forest_tables, "NODES_PER_LOAD", 30)
    monkeypatch.setattr(
        forest_tables,
        "load_forests",
        lambda *args: batch_sizes.append(args[0].count()) or original_load(*args),
    )
    assert_same_rows(query(spark, odd_dir), expected_df)
    assert 1 < len(batch_sizes) and max(batch_sizes) <= 30


def test_stored_forests_are_listed_for_empty_input(spark, odd_dir, tmp_path):
    feature_rows(spark, odd_dir).limit(0).write.parquet(
        table_path(tmp_path, "feature_rows")
    )
    shutil.copy(table_path(odd_dir, "forest_nodes"), tmp_path)
    assert collect_tuples(
        forests.compare_saved_models(spark, str(tmp_path)), "place"
    ) == [
        (model_id, 0, 0, 0, 0, *[None] * 5, rank)
        for rank, model_id in enumerate((-3, 8, 2**40), start=1)
    ]
    assert [
        row[2:] for row in collect_tuples(forests.learning_curve(spark, str(tmp_path)))
    ] == [(None, 0, None)] * 18


def test_partition_count_scales_with_data_size_not_cores(spark, monkeypatch):
    monkeypatch.setattr(blocks, "CELLS_PER_TASK", 100)
    packed_dfs = [
        blocks.pack(spark.range(n_rows), ["id"], {}) for n_rows in (50, 1000, 3000)
    ]
    assert [df.rdd.getNumPartitions() for df in packed_dfs] == [1, 10, 30]


def test_margin_checkpoints_exclude_features_and_avoid_shuffling_blocks(
    four_rows, monkeypatch
):
    checkpoint_columns = []
    plans = []
    original_checkpoint = trainer.checkpoint
    original_samples = trainer._samples
    monkeypatch.setattr(blocks, "CELLS_PER_TASK", 2)
    monkeypatch.setattr(trainer, "TREES_PER_CHECKPOINT", 1)
    monkeypatch.setattr(
        trainer,
        "checkpoint",
        lambda rows: checkpoint_columns.append(rows.columns)
        or original_checkpoint(rows),
    )
    monkeypatch.setattr(
        trainer,
        "_samples",
        lambda *args: plans.append(get_physical_plan(args[0]))
        or original_samples(*args),
    )
    fit_forest(four_rows, "x", "y", FitSpec(["x"], replace(STUMP_PARAMS, epoch=2)))
    assert checkpoint_columns == [["block", "margins"]]
    assert "Exchange" not in plans[-1].partition("InMemoryTableScan")[0]


def test_deep_tree_routing_limits_comparisons_per_row():
    nodes = {
        n: Node(feature="x", split_value=(n + 0.5) * 2 ** (13 - n.bit_length()) - 4097)
        for n in range(1, 8192)
    }
    values, comparison_counts = np.arange(4096), []

    def goes_left(_, split_value, rows):
        comparison_counts.append(len(values[rows]))
        return values[rows] <= split_value

    assert Tree(nodes).route(goes_left, 4096).tolist() == values.tolist()
    assert sum(comparison_counts) <= 28 * 4096


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_approximate_weighted_quantiles_stay_within_error_bound(
    spark, request, folder, monkeypatch
):
    monkeypatch.setattr(candidates, "BUCKETS_PER_PASS", 1)
    folder = request.getfixturevalue(folder)
    scores_pdf = forests.boost_predict(spark, folder).toPandas()
    features_pdf = read_frame(folder, "feature_rows").merge(
        scores_pdf[scores_pdf.model_id == scores_pdf.model_id.min()]
    )
    weights = (features_pdf.probability * (1 - features_pdf.probability)).to_numpy()
    quantiles_pdf = forests.approx_weighted_quantiles(spark, folder).toPandas()
    assert set(quantiles_pdf.feature) == {
        name for name in FEATURES if features_pdf[name].notna().any()
    }
    for feature, cuts_pdf in quantiles_pdf.sort_values("cut_no").groupby("feature"):
        x = features_pdf[feature].to_numpy()
        cut_points = cuts_pdf.cut.to_numpy()
        quantile_levels = np.arange(1, 34) / 34
        total_weight = weights[~np.isnan(x)].sum()
        assert cuts_pdf.total_weight.tolist() == pytest.approx([total_weight] * 33)
        assert cuts_pdf.cut.is_monotonic_increasing and np.isin(cut_points, x).all()
        assert (
            (x < cut_points[:, None]) @ weights
            <= (quantile_levels + 0.01) * total_weight
        ).all()
        assert (
            (x <= cut_points[:, None]) @ weights
            >= (quantile_levels - 0.01) * total_weight
        ).all()


def test_estimator_works_with_spark_tuning(spark):
    df = spark.range(200).selectExpr(
        "id AS row_id", "id % 10 AS x", "INT(id % 10 > 4) AS label"
    )
    classifier = BoostedTreesClassifier(
        inputCols=["x"], epoch=1, sample_ratio=1.0, quantiles=10
    )
    grid = ParamGridBuilder().addGrid(classifier.tree_height, [0, 1]).build()
    evaluator = MulticlassClassificationEvaluator(metricName="accuracy")
    tuned_model = TrainValidationSplit(
        estimator=classifier, estimatorParamMaps=grid, evaluator=evaluator, seed=1
    ).fit(df)
    assert tuned_model.validationMetrics[0] < tuned_model.validationMetrics[1] == 1.0


def with_key_features(rows):
    return rows.selectExpr(
        "*", "kind * 1.5 + part AS mixed", "IF(part = 1, NULL, -kind) AS gappy"
    )


KEY_FEATURES = blocks.DerivedFeatures(
    ["mixed", "gappy"], {"kind": "kind", "part": "id % 3"}, with_key_features
)


@pytest.fixture
def keyed_rows(spark):
    label_expr = "INT(pmod(hash(id), 12) < id % 7 + 2 * (id % 3)) AS y"
    return spark.range(0, 900, 1, 2).selectExpr(
        "id", "nullif(id % 7, 0) AS kind", "sin(id) AS x", label_expr
    )


def test_derived_features_are_stored_once_per_key(keyed_rows):
    packed_df = blocks.pack(keyed_rows, ["x"], {}, derived=KEY_FEATURES)
    assert [list(map(len, row.codes)) for row in packed_df.collect()] == [
        [2 * 450, 21, 21]
    ] * 2


def test_fit_with_derived_features_matches_fit_on_wide_table(keyed_rows, monkeypatch):
    monkeypatch.setattr(trainer, "TREES_PER_CHECKPOINT", 1)
    fit_spec = FitSpec(
        ["gappy", "x", "mixed"], replace(SAMPLED_PARAMS, epoch=2, feature_ratio=0.7)
    )
    wide_forest = fit_forest(
        with_key_features(keyed_rows.selectExpr("*", "id % 3 AS part")),
        "id",
        "y",
        fit_spec,
    )
    derived_forest = fit_forest(keyed_rows, "id", "y", fit_spec, derived=KEY_FEATURES)
    assert derived_forest.features & set(KEY_FEATURES.names)
    for tree, expected_tree in zip(
        derived_forest.trees.values(), wide_forest.trees.values(), strict=True
    ):
        assert tree.nodes == {
            node_id: tuple(map(close, node))
            for node_id, node in expected_tree.nodes.items()
        }


def test_block_encoding_avoids_copying_entire_input():
    cells = np.arange(200_000.0) % 9
    feature_names = [f"f{i}" for i in range(50)]
    batch = pa.ListArray.from_arrays(
        np.arange(0, len(cells) + 1, len(feature_names)),
        pa.array(cells, mask=cells == 8),
    )
    tracemalloc.start()
    block = blocks._encode(pa.chunked_array([batch] * 4), feature_names)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2 * cells.nbytes
    assert (
        block.levels["f1"].tolist() == list(range(8))
        and block.codes["f1"].tolist() == cells[1::50].tolist() * 4
    )


def test_large_blocks_are_sent_in_separate_arrow_batches(spark, monkeypatch):
    def unpack_single_row_batches(batches):
        for batch in batches:
            (row,) = batch.to_struct_array()
            yield row

    for module in (trainer, histograms):
        monkeypatch.setattr(module, "block_rows", unpack_single_row_batches)
    feature_names = [f"x{i}" for i in range(1, 6)]
    original_max_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    df = spark.range(0, 120_000, 1, 2).selectExpr(
        "id", "id % 2 AS y", *(f"id / {name[1]} AS {name}" for name in feature_names)
    )
    assert (
        fit_forest(df, "id", "y", FitSpec(feature_names, STUMP_PARAMS))
        .trees[1]
        .nodes[1]
        .n_rows
        == 120_000
    )
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_max_bytes
    )


def test_routed_batch_is_freed_without_garbage_collection():
    tree, values = Tree(
        {n: Node(feature="x", split_value=n) for n in range(1, 64)}
    ), np.arange(64)
    values_ref = weakref.ref(values)
    gc.disable()
    try:
        tree.route(
            lambda _, split_value, rows, batch=values: batch[rows] <= split_value,
            len(values),
        )
        del values
        assert values_ref() is None
    finally:
        gc.enable()


def test_chunked_block_encoding_matches_unchunked_encoding(spark, monkeypatch):
    feature_exprs = {
        "many": "sin(id)",
        "gappy": "IF(id < 200, NULL, -(id % 5D))",
        "empty": "DOUBLE('nan')",
    }
    df = spark.range(0, 700, 1, 1).selectExpr(
        "id", *(f"{sql} AS {name}" for name, sql in feature_exprs.items())
    )
    vector_exprs = {"g": "id / 7", "drawn": "array(id % 2 = 0, id % 3 = 0)"}
    expected = blocks.pack(df, list(feature_exprs), vector_exprs).collect()
    limit_raw_cells(monkeypatch, 300)
    assert blocks.pack(df, list(feature_exprs), vector_exprs).collect() == expected


def limit_raw_cells(monkeypatch, max_cells):
    def encode_with_limit(arrays, features, original_encode=blocks._encode):
        if len(arrays) * len(features) > max_cells:
            raise MemoryError("too many raw cells are held at once")
        return original_encode(arrays, features)

    monkeypatch.setattr(blocks, "_PART_CELLS", max_cells)
    monkeypatch.setattr(blocks, "_encode", encode_with_limit)


def test_cross_validation_respects_raw_cell_limit(spark, monkeypatch):
    limit_raw_cells(monkeypatch, 50)
    df = spark.range(0, 400, 1, 1).selectExpr(
        "id", "id % 4 AS x", "INT(id % 4 > 1) AS y"
    )
    scores_df = cross_validate(
        LabelledDataset.of(df, "id", "y"), STUMP_PARAMS, n_folds=2
    )
    assert collect_tuples(scores_df.select("id", "prediction"), "id") == [
        (n, int(n % 4 > 1)) for n in range(400)
    ]


def test_fit_on_many_indicators_respects_raw_cell_limit(spark, monkeypatch):
    limit_raw_cells(monkeypatch, 1000)
    indicator_exprs = [f"INT(id DIV 20 = {value}) AS is_{value}" for value in range(20)]
    df = spark.range(0, 400, 1, 1).selectExpr(
        "id", "INT(id DIV 20 = 13) AS y", *indicator_exprs
    )
    nodes = LabelledDataset.of(df, "id", "y").fit(STUMP_PARAMS).trees[1].nodes
    assert (nodes[1].feature, nodes[2].n_rows, nodes[3].n_rows) == ("is_13", 380, 20)
