"""Classifier jobs: training and evaluation, cross-validation, and prediction on unlabelled rows."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Sequence
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tabwright.boosting.blocks import DerivedFeatures
from tabwright.boosting.forest import Forest
from tabwright.boosting.params import BoostingParams
from tabwright.boosting.prediction import (
    learning_curves,
    predict,
    predict_by_position,
    predict_with_each,
)
from tabwright.boosting.trainer import FitSpec, fit_forest, fit_forests
from tabwright.functions.metrics import log_loss
from tabwright.functions.sql import literal, quote, quote_all
from tabwright.operators.evaluation import compute_classification_metrics
from tabwright.operators.reshape import select, with_columns
from tabwright.operators.sampling import SPLITS, assign_folds, assign_splits
from tabwright.plans.datasets import PASSENGERS, RawTableSpec
from tabwright.plans.model_tables import TARGETS, ModelTables, build_model_views
from tabwright.session import run_concurrently
from tabwright.sources import files
from tabwright.sources.csv import write_csv
from tabwright.sources.forests import save_forest
from tabwright.sources.tables import write_table
from tabwright.sources.workspace import create_local_dataframe

DEFAULT_PARAMS = BoostingParams()
IN_TRAIN_SPLIT = "split = 'train'"

logger = logging.getLogger(__name__)


class LabelledDataset(NamedTuple):
    """A model-ready DataFrame and the names of its unique id, 0/1 label and numeric feature columns.

    Features listed in ``derived`` do not have to be present as columns.
    """

    rows: DataFrame
    row_id: str
    label: str
    features: Sequence[str]
    derived: DerivedFeatures | None = None

    @classmethod
    def of(cls, df: DataFrame, row_id: str, label: str) -> LabelledDataset:
        """Build a dataset that uses every column except ``row_id`` and ``label`` as a feature."""
        return cls(
            df,
            row_id,
            label,
            [name for name in df.columns if name not in (row_id, label)],
        )

    @classmethod
    def of_tables(
        cls, model_tables: ModelTables, table: RawTableSpec = PASSENGERS
    ) -> LabelledDataset:
        """Build a dataset from the feature stages' train table, deferring derived columns where possible."""
        df, derived = model_tables.parts or (model_tables.tables.train, None)
        return cls(
            df, table.roles.row_id, table.roles.label, model_tables.features(), derived
        )

    def wide_rows(self) -> DataFrame:
        """Return the rows with a column for every feature, including derived features."""
        if self.derived is None:
            return self.rows
        wide_df = self.derived.add(
            with_columns(
                self.rows.selectExpr("*", "struct(*) AS _given"), self.derived.keys
            )
        )
        return wide_df.selectExpr("_given.*", *quote_all(self.derived.names))

    def split(self) -> LabelledDataset:
        """Add a ``split`` column: 80% train, 10% validation and the rest test."""
        return self._replace(rows=assign_splits(self.rows, self.row_id))

    def fit(self, params: BoostingParams, row_filter: str = "true") -> Forest:
        return fit_forest(
            self.rows,
            self.row_id,
            self.label,
            FitSpec(self.features, params, row_filter),
            derived=self.derived,
        )


class TrainingResult(NamedTuple):
    forest: Forest
    seconds: float
    metrics: DataFrame
    curves: DataFrame


def evaluate_splits(data: LabelledDataset, forests: dict[int, Forest]) -> DataFrame:
    """Compute row count, mean log loss, confusion counts and metrics per ``model_id`` and ``split``, even if empty."""
    scored_df = predict_with_each(data.wide_rows(), forests, "split", data.label)
    all_splits_df = create_local_dataframe(
        data.rows.sparkSession,
        [(m, s) for m in forests for s in SPLITS],
        "model_id bigint, split string",
    )
    extra_aggs = {
        "n_rows": "count(prediction)",
        "log_loss": log_loss(quote(data.label), "probability"),
    }
    return compute_classification_metrics(
        scored_df.unionByName(all_splits_df, allowMissingColumns=True),
        data.label,
        "prediction",
        ["model_id", "split"],
        extra_aggs,
    )


def train_and_evaluate(
    data: LabelledDataset, folder: str, params: BoostingParams = DEFAULT_PARAMS
) -> TrainingResult:
    """Split the dataset, fit on the train split and evaluate on all three splits.

    Outputs under ``folder``: ``forest``, ``metrics``, ``curves`` (train and validation loss and accuracy after
    each tree) and ``summary.json`` (parameters and training time).
    """
    spark, data = data.rows.sparkSession, data.split()
    start_time = time.perf_counter()
    forest = data.fit(params, IN_TRAIN_SPLIT)
    seconds = time.perf_counter() - start_time
    logger.info("fitted %d trees in %.1f seconds", params.epoch, seconds)

    curves_df = learning_curves(
        data.wide_rows().filter("split != 'test'"), {1: forest}, data.label, by="split"
    )
    metrics_df, curves_df, _ = run_concurrently(
        spark,
        lambda: write_table(
            evaluate_splits(data, {1: forest}).drop("model_id"), f"{folder}/metrics"
        ),
        lambda: write_table(curves_df.drop("model_id"), f"{folder}/curves"),
        lambda: save_forest(spark, forest, f"{folder}/forest"),
    )
    files.write_text(
        spark,
        f"{folder}/summary.json",
        json.dumps({**asdict(params), "training_seconds": seconds}, indent=2),
    )
    return TrainingResult(forest, seconds, metrics_df, curves_df)


def fit_and_score(
    data: LabelledDataset, params: BoostingParams = DEFAULT_PARAMS
) -> DataFrame:
    """Fit on the train split, then add ``split``, ``probability`` and ``prediction`` to every row."""
    data = data.split()
    return predict(data.wide_rows(), data.fit(params, IN_TRAIN_SPLIT))


def cross_validate(
    data: LabelledDataset, params: BoostingParams = DEFAULT_PARAMS, n_folds: int = 5
) -> DataFrame:
    """Add ``fold`` and the out-of-fold ``probability`` and ``prediction`` to every row."""
    folds_df = assign_folds(data.wide_rows(), data.row_id, n_folds)
    fit_specs = [
        FitSpec(data.features, params, f"fold != {fold}") for fold in range(n_folds)
    ]
    forests = dict(fit_forests(folds_df, data.row_id, data.label, fit_specs))
    return predict_by_position(
        folds_df, [forests[fold] for fold in range(n_folds)], "fold"
    )


def compare_target_encoding(
    model_tables: ModelTables,
    params: BoostingParams = DEFAULT_PARAMS,
    table: RawTableSpec = PASSENGERS,
) -> DataFrame:
    """Fit on the same train split with and without target encoding, and evaluate both models on every split.

    If target encoding overfits, it widens the gap between the train metrics and the validation and test metrics.
    """
    data = LabelledDataset.of_tables(model_tables, table).split()
    feature_sets = [model_tables.features(without=TARGETS), model_tables.features()]
    fit_specs = [FitSpec(features, params, IN_TRAIN_SPLIT) for features in feature_sets]
    forests = dict(
        fit_forests(data.rows, data.row_id, data.label, fit_specs, derived=data.derived)
    )
    return evaluate_splits(data, forests).selectExpr(
        "model_id = 1 AS target_encoding",
        "split",
        "n_rows",
        f"{literal([len(features) for features in feature_sets])}[INT(model_id)] AS n_features",
        "tn + tp AS n_right",
        "acc",
        "log_loss",
    )


def predict_submission(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    folder: str,
    params: BoostingParams = DEFAULT_PARAMS,
    table: RawTableSpec = PASSENGERS,
) -> DataFrame:
    """Build features from the raw tables, fit a forest on all training rows and score every test row.

    Outputs under ``folder``: the cleaned stage, ``forest``, ``scores`` (also returned) and the ``submission`` CSV.
    """
    row_id = table.roles.row_id
    label = table.roles.label
    model_tables = build_model_views(spark, train_path, test_path, folder, table)
    forest = LabelledDataset.of_tables(model_tables, table).fit(params)
    predictions_df = predict(model_tables.tables.test, forest).selectExpr(
        quote(row_id), "probability", f"prediction AS {quote(label)}"
    )
    scores_df, _ = run_concurrently(
        spark,
        lambda: write_table(predictions_df, f"{folder}/scores"),
        lambda: save_forest(spark, forest, f"{folder}/forest"),
    )
    write_csv(
        select(scores_df, row_id, label).toDF(
            *(table.submission_header or (row_id, label))
        ),
        f"{folder}/submission",
    )
    return scores_df
