from __future__ import annotations

import json
import re
from dataclasses import astuple, replace
from math import nan
from pathlib import Path

import pytest

from tabwright import cli
from tabwright.boosting import trainer
from tabwright.boosting.params import BoostingParams
from tabwright.boosting.prediction import predict
from tabwright.operators import trials
from tabwright.operators.reshape import with_columns
from tabwright.operators.sampling import assign_folds
from tabwright.operators.trials import expand_param_grids, parse_confusion_matrix
from tabwright.plans import training, tuning
from tabwright.queries.inputs import load_labelled_features, load_raw_passengers
from tabwright.sources import forests
from tabwright.sources.csv import read_csv, write_csv
from tabwright.sources.tables import SCHEMAS, table_path
from tabwright.sources.trial_log import TrialLog
from tabwright.sources.workspace import create_local_dataframe
from tests.support import assert_same_rows, collect_tuples

FAST_PARAMS = BoostingParams(epoch=2, tree_height=2, sample_ratio=0.8)
GRID = {"epoch": [1, 2], "tree_height": [1, 2, 2]}


def flip_labels(
    data: training.LabelledDataset, df, condition: str
) -> training.LabelledDataset:
    return data._replace(
        rows=with_columns(
            df, {"survived": f"IF({condition}, 1 - survived, survived)"}
        ).select(data.rows.columns)
    )


def test_default_training_is_accurate_on_held_out_rows(spark, medium_dir, tmp_path):
    data = load_labelled_features(spark, medium_dir)
    result = training.train_and_evaluate(data, str(tmp_path))
    n = data.rows.count()
    metrics = {row["split"]: row for row in result.metrics.collect()}
    assert [metrics[split].n_rows for split in ("train", "validation")] == [
        n * 8 // 10,
        n // 10,
    ]
    assert sum(row.tn + row.fp + row.fn + row.tp for row in metrics.values()) == n
    assert all(row.acc > 0.7 for row in metrics.values())
    assert all(
        tree.nodes[1].n_rows == n * 8 // 10 // 4 and max(tree.nodes) < 128
        for tree in result.forest.trees.values()
    )

    curves = {(row["split"], row.tree_no): row for row in result.curves.collect()}
    assert len(curves) == 20
    for split in ("train", "validation"):
        assert curves[split, 10].log_loss == pytest.approx(metrics[split].log_loss)
        assert curves[split, 10].log_loss < curves[split, 1].log_loss
    assert (
        json.loads((tmp_path / "summary.json").read_text())["training_seconds"]
        == result.seconds
        > 0
    )


def test_training_does_not_leak_held_out_labels(spark, odd_dir):
    data = load_labelled_features(spark, odd_dir)
    variants = (data, flip_labels(data, data.split().rows, "split != 'train'"))
    assert_same_rows(
        *(
            training.fit_and_score(variant, FAST_PARAMS).select(
                "row_id", "split", "probability"
            )
            for variant in variants
        )
    )


def test_cross_validation_does_not_leak_in_fold_labels(spark, odd_dir):
    data = load_labelled_features(spark, odd_dir)
    variants = (data, flip_labels(data, assign_folds(data.rows, "row_id"), "fold = 1"))
    scores = [
        training.cross_validate(variant, FAST_PARAMS).select(
            "row_id", "fold", "probability"
        )
        for variant in variants
    ]
    assert_same_rows(*(df.filter("fold = 1") for df in scores))
    with pytest.raises(AssertionError):
        assert_same_rows(*(df.filter("fold = 2") for df in scores))


def test_interrupted_grid_search_resumes_without_repeating_trials(
    spark, odd_dir, tmp_path, monkeypatch
):
    data = load_labelled_features(spark, odd_dir)
    path = str(tmp_path / "log")
    original_append = TrialLog.append

    def append_and_interrupt(log, trial):
        original_append(log, trial)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TrialLog, "append", append_and_interrupt)
        tuning.grid_search(data, GRID, path)
    assert collect_tuples(
        tuning.grid_search(data, GRID, path, trials_at_once=2).select(
            "epoch", "tree_height"
        )
    ) == [(1, 2), (2, 1), (2, 2)]
    assert tuning.grid_search(data, GRID, path).isEmpty()

    log = TrialLog(spark, path).read()
    assert_same_rows(
        log.drop("time_s"),
        tuning.grid_search(data, GRID, str(tmp_path / "unbroken")).drop("time_s"),
    )
    assert_same_rows(parse_confusion_matrix(log).drop("readable"), log)


def test_grid_search_packs_data_once_and_times_each_trial(
    spark, odd_dir, tmp_path, monkeypatch
):
    pack_calls, original_pack = [], trainer.pack
    monkeypatch.setattr(
        trainer, "pack", lambda *args: pack_calls.append(args) or original_pack(*args)
    )
    grid = {
        "epoch": [1],
        "sample_ratio": [1],
        "tree_height": [1, 6],
        "quantiles": range(2, 11),
    }
    result = tuning.grid_search(
        load_labelled_features(spark, odd_dir), grid, str(tmp_path)
    )
    durations = {
        (row.quantiles, row.tree_height): row.time_s for row in result.collect()
    }
    assert len(pack_calls) == 1 and len(durations) == 18
    assert all(
        0 < durations[quantiles, 1] < durations[quantiles, 6]
        for quantiles in range(2, 11)
    )


def test_chunked_forest_scoring_uses_saved_learning_rate(
    spark, odd_dir, tmp_path, monkeypatch
):
    data = load_labelled_features(spark, odd_dir)
    forest = data.fit(replace(FAST_PARAMS, learning_rate=0.1))
    forests.save_forest(spark, forest, str(tmp_path / "forest"))
    monkeypatch.setattr(forests, "NODES_PER_LOAD", 3)
    paths = (
        table_path(odd_dir, "feature_rows"),
        str(tmp_path / "forest"),
        str(tmp_path / "scores"),
    )
    cli.main(["score", *paths, "--id", "row_id"])
    scores = spark.read.parquet(paths[-1]).drop("model_id")
    assert_same_rows(scores, predict(data.rows, forest).select(scores.columns))


@pytest.mark.parametrize("values_per_list", [5, 100])
def test_large_grid_is_expanded_in_chunks_across_partitions(
    spark, monkeypatch, values_per_list
):
    monkeypatch.setattr(trials, "_VALUES_PER_LIST", values_per_list)
    monkeypatch.setattr(trials, "_COMBINATIONS_PER_CHUNK", 7)
    entries = [(1, name, float(value)) for name in "ab" for value in range(12)]
    result = expand_param_grids(
        create_local_dataframe(spark, entries, SCHEMAS["search_grids"]),
        {"a": "int", "b": "double"},
    )
    assert collect_tuples(result, "a", "b") == [
        (1, a, b) for a in range(12) for b in range(12)
    ]
    assert result.selectExpr("spark_partition_id()").distinct().count() > 1


def test_get_best_params_breaks_ties_by_lowest_parameters(spark):
    scores = {5: nan, 6: None, 30: 0.9, 20: 0.9, 10: 0.8}
    rows = [
        (*astuple(BoostingParams(epoch)), 1.0, None, acc, None, None, None)
        for epoch, acc in scores.items()
    ]
    assert tuning.get_best_params(
        create_local_dataframe(spark, rows, SCHEMAS["stopped_search"])
    ) == BoostingParams(epoch=20)


def test_cli_runs_train_score_search_and_analyze(spark, odd_dir, tmp_path):
    config_path = tmp_path / "config.json"
    input_path = table_path(odd_dir, "feature_rows")
    config_path.write_text(
        json.dumps(
            {
                "params": {"epoch": 1, "tree_height": 1},
                "grid": {"epoch": [1], "tree_height": [0, 1]},
            }
        )
    )

    def run_cli(*args):
        cli.main(["--config", str(config_path), *map(str, args)])

    run_cli("train", input_path, tmp_path / "model", "--id", "row_id")
    run_cli(
        "score",
        input_path,
        tmp_path / "model/forest",
        tmp_path / "scores",
        "--id",
        "row_id",
    )
    run_cli("search", input_path, tmp_path / "log", "--id", "row_id")
    run_cli("analyze", tmp_path / "log", tmp_path / "analysis")
    counts = [
        spark.read.parquet(str(tmp_path / name)).count()
        for name in ("scores", "log", "analysis/best_and_worst")
    ]
    assert counts == [240, 2, 4]


def extract_readme_code_block(language: str) -> str:
    readme = Path(__file__).parent.parent / "README.md"
    return re.search(rf"```{language}\n(.*?)```", readme.read_text(), re.DOTALL)[1]


def test_readme_library_example_runs(spark, odd_dir):
    namespace = load_raw_passengers(spark, odd_dir)._asdict()
    exec(extract_readme_code_block("python"), namespace)
    assert namespace["predictions"].filter("prediction IS NOT NULL").count() == 120


def test_readme_config_runs_end_to_end_on_custom_dataset(spark, tmp_path):
    settings = json.loads(extract_readme_code_block("json")) | {
        "params": {"epoch": 2, "tree_height": 2}
    }
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    customers = spark.range(400).selectExpr(
        "id",
        "INT(id % 2 = 1 AND id % 10 != 1) AS churned",
        "id % 3 AS plan",
        "IF(id % 2 = 0, 'north', 'south') AS region",
        "IF(id % 7 = 0, NULL, id % 41) AS tenure",
        "id / 8 AS spend",
        "'someone' AS name",
    )

    def run_cli(command, *paths):
        cli.main(
            [
                "--config",
                str(tmp_path / "settings.json"),
                command,
                *(str(tmp_path / path) for path in paths),
            ]
        )

    write_csv(customers, str(tmp_path / "csv"))
    run_cli("import-csv", "csv", "train")
    run_cli("profile", "train", "profile")
    run_cli("submit", "train", "train", "out")
    predictions = read_csv(spark, str(tmp_path / "out/submission"))
    assert predictions.columns == ["id", "churned"]
    assert collect_tuples(predictions, "id") == [(i, i % 2) for i in range(400)]
