"""Save a fitted feature pipeline and forest to a self-contained model folder, and use it to score raw rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tabwright.boosting.params import BoostingParams
from tabwright.boosting.prediction import BASE_MARGIN_COL, PREDICTION_EXPR, with_margin
from tabwright.functions.sql import literal
from tabwright.operators.base import Learned
from tabwright.operators.reshape import with_columns
from tabwright.plans.cleaning import CleaningModel, fit_cleaning
from tabwright.plans.datasets import PASSENGERS, RawTableSpec, TrainTest
from tabwright.plans.feature_stages import BlockFeatures, add_features, derived_features
from tabwright.plans.model_tables import (
    CROSSES,
    GROUPS,
    TARGETS,
    list_features_by_stage,
    build_stage_fitters,
)
from tabwright.plans.training import DEFAULT_PARAMS, LabelledDataset
from tabwright.session import run_concurrently
from tabwright.sources.forests import StoredForests, save_forest
from tabwright.sources.models import load_model, save_model, invalidate_model
from tabwright.sources.tables import write_table


@dataclass(eq=False)
class FeaturePipelineModel(Learned):
    """Transforms raw unlabelled rows into the row id and the features of all four stages. Other columns are ignored.

    ``names`` maps each stage to the features it adds.
    """

    cleaning: CleaningModel
    blocks: Sequence[BlockFeatures]
    names: Mapping[str, Sequence[str]]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cleaned_df = self.cleaning.transform(dataset)
        return add_features(cleaned_df, self.blocks, cleaned_df.columns)


@dataclass(frozen=True)
class SavedModel:
    """Metadata for a model folder. The forest is stored separately in the ``forest`` subfolder."""

    features: FeaturePipelineModel
    params: BoostingParams


def fit_and_save(
    train_df: DataFrame,
    folder: str,
    params: BoostingParams = DEFAULT_PARAMS,
    table: RawTableSpec = PASSENGERS,
) -> SavedModel:
    """Fit the four feature stages and a forest on all raw training rows, overwriting any model in ``folder``."""
    spark = train_df.sparkSession
    roles = table.roles
    stages = [CROSSES, GROUPS, TARGETS]
    cleaned_df, cleaning_model = fit_cleaning(train_df, table)
    cleaned = TrainTest(cleaned_df, cleaned_df.drop(roles.label).limit(0))
    base_cols = roles.features(train_df)
    blocks = run_concurrently(
        spark, *build_stage_fitters(cleaned, stages, table).values()
    )
    features_by_stage = list_features_by_stage(
        base_cols,
        roles.row_id,
        {stage: block.names for stage, block in zip(stages, blocks)},
    )
    derived = derived_features(cleaned_df, blocks, table)
    forest = LabelledDataset(
        cleaned_df, roles.row_id, roles.label, [*base_cols, *derived.names], derived
    ).fit(params)

    model = SavedModel(
        FeaturePipelineModel(
            cleaning_model, [block.on_test for block in blocks], features_by_stage
        ),
        params,
    )
    invalidate_model(spark, folder)
    save_forest(spark, forest, f"{folder}/forest")
    save_model(spark, model, folder)
    return model


def score_raw_rows(model_folder: str, raw_df: DataFrame, output_path: str) -> DataFrame:
    """Score raw rows and write their id, features, unscaled ``leaf_sum``, ``probability`` and ``prediction``.

    Overwrites existing output. Nothing is fitted on ``raw_df``. Fails if a column required by the model is missing.
    """
    spark = raw_df.sparkSession
    model: SavedModel = load_model(spark, model_folder)
    features_df = model.features.transform(raw_df)
    unscaled_forests = StoredForests(
        spark.read.parquet(f"{model_folder}/forest"),
        features_df.columns[1:],
        learning_rate=1.0,
    )
    leaf_sum_df = unscaled_forests.with_only_forest(
        with_margin, features_df
    ).withColumnRenamed(BASE_MARGIN_COL, "leaf_sum")
    scored_df = with_columns(
        leaf_sum_df,
        {
            "probability": f"1 / (1 + exp(-{literal(model.params.learning_rate)} * leaf_sum))"
        },
    )
    return write_table(
        with_columns(scored_df, {"prediction": PREDICTION_EXPR}), output_path
    )
