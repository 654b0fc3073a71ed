"""Test the count-based feature stages against a pandas reference that computes every candidate for every row."""

from __future__ import annotations

import math
import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tabwright.boosting import trainer
from tabwright.boosting.params import BoostingParams
from tabwright.boosting.prediction import predict
from tabwright.operators.sampling import assign_folds
from tabwright.plans import model_tables, training
from tabwright.plans.datasets import PASSENGERS, TrainTest
from tabwright.plans.model_tables import (
    CLEANED,
    CROSSES,
    GROUPS,
    TARGETS,
    build_model_tables,
)
from tabwright.plans.saved_model import fit_and_save, score_raw_rows
from tabwright.queries import cleaning_sql, stages, stages_sql
from tabwright.queries.inputs import CATEGORICAL, NUMERIC
from tabwright.sources.models import load_model
from tabwright.sources.tables import table_path
from tests import brute_force
from tests.support import (
    assert_same_rows,
    close,
    configured,
    get_physical_plan,
    run_sql,
    collect_tuples,
)

QUARTILES = {
    "q1": lambda values: values.quantile(0.25),
    "q2": lambda values: values.quantile(0.75),
}
SHARED_STATS = ["mean", "var", "max", "min", "median", "q1", "q2"]


def raw_paths(folder: str) -> tuple[str, str]:
    return table_path(folder, "passengers_train"), table_path(folder, "passengers_test")


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("features"))


@pytest.fixture(scope="module")
def built(spark, odd_dir, folder):
    return build_model_tables(spark, *raw_paths(odd_dir), folder)


@pytest.fixture(scope="module")
def final(built) -> pd.DataFrame:
    return built.tables.stacked().toPandas().set_index("passenger_id").sort_index()


@pytest.fixture(scope="module")
def ranked(odd_dir) -> pd.DataFrame:
    pdf = (
        run_sql(cleaning_sql.CLEAN_PASSENGERS, odd_dir)
        .to_pandas()
        .set_index("passenger_id")
        .sort_index()
    )
    train_pdf = pdf[pdf.dataset == "train"]
    return pdf.assign(
        **{
            c: pdf[c].map({v: i for i, v in enumerate(sorted(set(train_pdf[c])))})
            for c in CATEGORICAL
        }
    )


def group_candidates(
    encoded_pdf: pd.DataFrame, keys: list[str]
) -> dict[str, pd.Series]:
    train_pdf = encoded_pdf[encoded_pdf.dataset == "train"]
    return {
        f"{column}_{key}_{stat}": encoded_pdf[key]
        .map(train_pdf.groupby(key)[column].agg(QUARTILES.get(stat, stat)))
        .astype(float)
        for key in keys
        for column in (*NUMERIC, *CATEGORICAL)
        if column != key
        for stat in SHARED_STATS
        + (["skew"] if column in NUMERIC else ["count", "nunique"])
    }


def target_candidates(
    encoded_pdf: pd.DataFrame, folds: pd.Series
) -> dict[str, pd.Series]:
    train_pdf = encoded_pdf[encoded_pdf.dataset == "train"]
    test_pdf = encoded_pdf[encoded_pdf.dataset == "test"]
    candidates = {}
    for key in CATEGORICAL:
        oof_stats = pd.DataFrame(
            np.nan, train_pdf.index, [*SHARED_STATS, "count", "nunique"]
        )
        for fold in range(5):
            oof_labels = train_pdf[folds != fold].groupby(key).survived
            for stat in oof_stats.columns:
                oof_stats.loc[folds == fold, stat] = train_pdf[key].map(
                    oof_labels.agg(QUARTILES.get(stat, stat))
                )
        codes, mean, median, std = (
            train_pdf[key],
            oof_stats["mean"],
            oof_stats["median"],
            np.sqrt(oof_stats["var"]),
        )
        features = {f"{key}_{stat}": oof_stats[stat] for stat in oof_stats.columns} | {
            f"dive1_survived_{key}_mean": codes / (mean + 1e-5),
            f"dive2_survived_{key}_median": codes / (median + 1e-5),
            f"minus1_survived_{key}_mean": codes - mean,
            f"minus2_survived_{key}_median": codes - median,
            f"norm_{key}": (codes - mean) / (std + 1e-5),
            f"gap_{key}": oof_stats.q2 - oof_stats.q1,
            f"mag1_{key}": median - mean,
            f"mag2_{key}": median / (mean + 1e-5),
            f"cv_{key}": std / (mean + 1e-5),
        }
        candidates |= {
            f"survived_{name}_kfold": pd.concat(
                [values, test_pdf[key].map(values.groupby(codes).mean())]
            ).sort_index()
            for name, values in features.items()
        }
    return candidates


def assert_block(report_df, candidates, final_pdf, compute_fill_value, mi_ratio):
    is_train = final_pdf.dataset == "train"
    rng = np.random.default_rng(0)
    report_rows = report_df.collect()
    labels = final_pdf.survived[is_train]
    mi_threshold = mi_ratio * np.mean([row.mi for row in report_rows if row.varies])
    assert sorted(row.feature for row in report_rows) == sorted(candidates)
    assert (
        0
        < sum(row.selected for row in report_rows)
        < sum(row.varies for row in report_rows)
        < len(report_rows)
    )
    for row in report_rows:
        x = candidates[row.feature]
        assert row.varies == (x[is_train].nunique() > 1)
        assert row.selected == (row.feature in final_pdf)
        if not row.varies:
            assert (
                row.f_score,
                row.mi,
                row.train_mean,
                row.test_mean,
                row.selected,
            ) == (None, None, None, None, False)
            continue
        x = x.fillna(compute_fill_value(x[is_train]))
        assert (row.train_mean, row.test_mean) == pytest.approx(
            (x[is_train].mean(), x[~is_train].mean())
        )
        assert row.f_score == close(brute_force.f_score(x[is_train], labels))
        mi_estimate = brute_force.noisy_neighbor_information(
            x[is_train].round(9).to_numpy(), labels.to_numpy(), rng
        )
        assert row.mi == pytest.approx(
            max(0, mi_estimate), abs=2 / math.sqrt(len(labels))
        )
        assert row.selected == (
            brute_force.f_tail(row.f_score, 1, len(labels) - 2) < 0.01
            and row.mi > mi_threshold
        )
        if row.selected:
            np.testing.assert_allclose(final_pdf[row.feature], x, rtol=1e-9, atol=1e-12)


def test_group_features_match_pandas_reference(spark, odd_dir, folder, final, ranked):
    keys = [
        row["column_name"]
        for row in run_sql(stages_sql.SELECT_GROUP_KEYS, odd_dir).to_pylist()
        if row["is_key"]
    ]
    report_df = spark.read.parquet(f"{folder}/{GROUPS}/report")
    assert_block(
        report_df, group_candidates(ranked, keys), final, lambda x: x.mode().min(), 0.1
    )


def test_target_encoding_matches_pandas_reference(spark, built, folder, final, ranked):
    folds = (
        assign_folds(built.tables.train.select("passenger_id"), "passenger_id")
        .toPandas()
        .set_index("passenger_id")
        .fold
    )
    report_df = spark.read.parquet(f"{folder}/{TARGETS}/report")
    assert_block(
        report_df,
        target_candidates(ranked, folds.sort_index()),
        final,
        pd.Series.mean,
        0.01,
    )


def test_feature_crosses_match_reference(odd_dir, built, final):
    selected_features = [
        row["feature"]
        for row in run_sql(stages_sql.CROSS_FEATURE_STAGE, odd_dir).to_pylist()
        if row["selected"]
    ]
    assert (
        built.blocks[CROSSES]
        == sorted(name for name in selected_features if "&" in name)
        != []
    )
    for name in built.blocks[CROSSES]:
        (left_col, right_col), (left_code, right_code) = (
            part.split("&") for part in name.split("_")
        )
        assert (
            final[name]
            == (final[left_col] == int(left_code))
            & (final[right_col] == int(right_code))
        ).all()


def test_final_tables_have_label_first_and_one_row_per_passenger(built, final, ranked):
    assert (
        built.tables.train.columns
        == ["survived", *built.tables.test.columns]
        == [
            "survived",
            "passenger_id",
            *built.features(),
        ]
    )
    assert final.index.equals(ranked.index)
    assert final[built.features()].notna().all(axis=None)


def test_query_returns_feature_blocks_as_arrays_sorted_by_name(
    spark, odd_dir, built, final, as_if_large
):
    cross_cols, group_cols, target_cols = (
        sorted(built.blocks[name]) for name in (CROSSES, GROUPS, TARGETS)
    )
    expected_pdf = final.reset_index()[
        ["dataset", "passenger_id", "survived", *built.blocks[CLEANED]]
    ].assign(
        crosses=[
            [name for name in cross_cols if row[name]]
            for row in final.to_dict("records")
        ],
        group_values=final[group_cols].to_numpy().tolist(),
        target_values=final[target_cols].to_numpy().tolist(),
    )
    assert_same_rows(stages.build_model_tables(spark, odd_dir), expected_pdf)


def test_views_match_materialized_tables(spark, odd_dir, built, tmp_path):
    views = model_tables.build_model_views(spark, *raw_paths(odd_dir), str(tmp_path))
    assert views.blocks == built.blocks
    assert_same_rows(views.tables.stacked(), built.tables.stacked())
    assert "Exchange hashpartitioning" not in get_physical_plan(views.tables.train)


def test_interrupted_run_resumes_and_has_no_test_set_leakage(
    spark, odd_dir, built, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    train_path = str(tmp_path / "train")
    output_dir = str(tmp_path / "out")
    spark.read.parquet(raw_paths(odd_dir)[0]).repartition(3).write.parquet(train_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(model_tables, "target_stage", interrupt)
        build_model_tables(spark, train_path, None, output_dir)

    for completed_stage in ("clean", "cross_stage", "group_stage"):
        monkeypatch.setattr(model_tables, completed_stage, interrupt)
    assert build_model_tables(
        spark, train_path, None, output_dir, target_encoding=False
    ).features() == built.features(without=TARGETS)
    assert_same_rows(
        build_model_tables(spark, train_path, None, output_dir).tables.train,
        built.tables.train,
    )

    spark.read.parquet(raw_paths(odd_dir)[0]).limit(50).write.mode("overwrite").parquet(
        train_path
    )
    with pytest.raises(InterruptedError):
        build_model_tables(spark, train_path, None, output_dir)


def test_materialized_stages_are_joined_without_shuffle(
    spark, odd_dir, built, folder, tmp_path, monkeypatch
):
    assembled_dfs = []
    original_assemble = model_tables.assemble
    monkeypatch.setattr(
        model_tables,
        "assemble",
        lambda *args: assembled_dfs.append(original_assemble(*args))
        or assembled_dfs[-1],
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
    resumed = build_model_tables(
        spark.newSession(),
        *raw_paths(odd_dir),
        shutil.copytree(folder, f"{tmp_path}/copy"),
    )
    assert [get_physical_plan(df).count("SortMergeJoin") for df in assembled_dfs] == [
        3,
        3,
    ]
    assert not any("Exchange" in get_physical_plan(df) for df in assembled_dfs)
    assert_same_rows(resumed.tables.stacked(), built.tables.stacked())


def test_saved_model_scores_raw_rows_in_new_session(spark, odd_dir, built, tmp_path):
    train_path, test_path = raw_paths(odd_dir)
    params = BoostingParams(epoch=2, tree_height=2, learning_rate=0.1, sample_ratio=1)
    fit_and_save(spark.read.parquet(train_path), f"{tmp_path}/model", params)
    model_path = shutil.copytree(tmp_path / "model", f"{tmp_path}/copy")
    test_df = spark.newSession().read.parquet(test_path)
    scores_df = score_raw_rows(
        model_path,
        test_df.drop("cabin").selectExpr("*", "1 AS deck"),
        f"{tmp_path}/scores",
    )

    forest = training.LabelledDataset.of(
        built.tables.train, "passenger_id", "survived"
    ).fit(params)
    assert_same_rows(scores_df.drop("leaf_sum"), predict(built.tables.test, forest))
    assert load_model(spark, model_path).params == params
    with pytest.raises(ValueError, match="lack.*fare"):
        score_raw_rows(model_path, test_df.drop("fare"), f"{tmp_path}/scores")
    with pytest.raises(FileNotFoundError):
        score_raw_rows(f"{tmp_path}/scores", test_df, f"{tmp_path}/other")


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (stages.cross_feature_stage, CROSSES),
        (stages.group_feature_stage, GROUPS),
        (stages.target_feature_stage, TARGETS),
    ],
)
def test_single_stage_output_matches_full_job(
    spark, odd_dir, built, folder, tmp_path, query, name
):
    query(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        *(
            TrainTest.read(spark, f"{output_dir}/{name}").stacked()
            for output_dir in (tmp_path, folder)
        )
    )


def test_job_rejects_column_without_role(spark, odd_dir, tmp_path):
    spark.read.parquet(raw_paths(odd_dir)[0]).selectExpr(
        "*", "1 AS deck"
    ).write.parquet(str(tmp_path / "train"))
    with pytest.raises(ValueError, match="deck"):
        build_model_tables(spark, str(tmp_path / "train"), None, str(tmp_path / "out"))


def test_job_rejects_string_feature_without_encoding(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="need codes.*sex"):
        build_model_tables(
            spark,
            *raw_paths(odd_dir),
            str(tmp_path),
            table=replace(PASSENGERS, codes={}),
        )


def test_target_encoding_comparison_uses_same_split_for_both_variants(built):
    comparison_df = training.compare_target_encoding(
        built, BoostingParams(epoch=3, tree_height=2, sample_ratio=1)
    )
    assert collect_tuples(
        comparison_df.select("target_encoding", "split", "n_rows", "n_features"),
        "target_encoding",
        "split",
    ) == [
        (
            target_encoding,
            split,
            n_rows,
            len(built.features(None if target_encoding else TARGETS)),
        )
        for target_encoding in (False, True)
        for split, n_rows in (("test", 30), ("train", 240), ("validation", 30))
    ]
    assert all(
        row.acc == row.n_right / 240 > 0.7 and row.log_loss < math.log(2)
        for row in comparison_df.where("split = 'train'").collect()
    )


def test_predict_submission_end_to_end(spark, medium_dir, tmp_path):
    train_pdf, test_pdf = map(pd.read_parquet, raw_paths(medium_dir))
    scores_pdf = training.predict_submission(
        spark, *raw_paths(medium_dir), str(tmp_path)
    ).toPandas()
    submission_pdf = pd.concat(
        map(pd.read_csv, Path(tmp_path, "submission").glob("*.csv"))
    )
    assert_same_rows(
        submission_pdf,
        scores_pdf[["passenger_id", "survived"]].set_axis(
            ["PassengerId", "Survived"], axis=1
        ),
    )
    assert sorted(scores_pdf.passenger_id) == sorted(test_pdf.passenger_id)
    assert (scores_pdf.survived == (scores_pdf.probability > 0.5)).all()

    joined_pdf = test_pdf.merge(scores_pdf)
    by_sex, by_class = (
        joined_pdf.groupby(column).probability.mean() for column in ("sex", "pclass")
    )
    assert joined_pdf.probability.mean() == pytest.approx(
        train_pdf.survived.mean(), abs=0.05
    )
    assert by_sex["female"] > by_sex["male"] + 0.25 and by_class[1] > by_class[3]
    assert (
        joined_pdf.groupby([*CATEGORICAL, *NUMERIC], dropna=False)
        .probability.nunique()
        .max()
        == 1
    )


def test_each_task_writes_one_bucket_of_larger_table(
    spark, odd_dir, tmp_path, monkeypatch
):
    train_path, test_path = raw_paths(odd_dir)
    n_train = spark.read.parquet(train_path).count()
    passenger_df = spark.read.parquet(test_path).drop("passenger_id").limit(1)
    spark.range(5 * n_train + 1).toDF("passenger_id").crossJoin(
        passenger_df
    ).write.parquet(f"{tmp_path}/test")
    monkeypatch.setattr(model_tables, "_ROWS_PER_BUCKET", n_train)
    with configured(spark, {"spark.sql.files.minPartitionNum": "1"}):
        build_model_tables(
            spark,
            train_path,
            f"{tmp_path}/test",
            f"{tmp_path}/out",
            target_encoding=False,
        )
    task_ids = [
        path.name.split("-")[1]
        for path in (tmp_path / "out" / CROSSES / "test").glob("part-*")
    ]
    assert len(task_ids) == len(set(task_ids)) == 6


@pytest.fixture
def packed_per_row(monkeypatch):
    """Record the per-row feature names that each fit passes to `trainer.pack`."""
    packed_features, original_pack = [], trainer.pack
    monkeypatch.setattr(
        trainer,
        "pack",
        lambda *args: packed_features.append(args[1]) or original_pack(*args),
    )
    return packed_features


def test_comparison_fits_on_narrow_table_and_matches_wide_table_metrics(
    spark, odd_dir, built, tmp_path, packed_per_row
):
    views = model_tables.build_model_views(spark, *raw_paths(odd_dir), str(tmp_path))
    params = BoostingParams(epoch=1, tree_height=3, sample_ratio=0.8)
    assert_same_rows(
        *(training.compare_target_encoding(tables, params) for tables in (views, built))
    )
    assert packed_per_row == [built.blocks[CLEANED], built.features()]


def test_saved_model_is_fitted_on_narrow_table(
    spark, odd_dir, built, tmp_path, packed_per_row
):
    train_df = spark.read.parquet(raw_paths(odd_dir)[0])
    model = fit_and_save(
        train_df, str(tmp_path / "model"), BoostingParams(epoch=1, tree_height=1)
    )
    assert model.features.names == built.blocks and packed_per_row == [
        built.blocks[CLEANED]
    ]
