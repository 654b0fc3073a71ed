"""Stages 1 to 3: generate a block of candidate features from the cleaned tables and apply feature selection.

Each stage has hundreds of candidates, but every candidate depends on only one or two categorical columns. They are
therefore scored from a single table of counts, and only the selected features are computed per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import combinations
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from tabwright.boosting.blocks import DerivedFeatures
from tabwright.functions.derive import cross_indicator, cross_name
from tabwright.functions.sql import literal, quote
from tabwright.functions.statistics import StatisticsSpec
from tabwright.operators.base import Learned
from tabwright.operators.encoding import (
    OrdinalEncoderModel,
    OrdinalEncoder,
    Vocabularies,
)
from tabwright.operators.group_stats import GroupStatisticsSweep, SweepFeaturesModel
from tabwright.operators.reshape import (
    COLUMN_INDEX,
    aggregate,
    melt_numbers,
    attach_column_names,
    project,
    with_columns,
)
from tabwright.operators.sampling import fold_index_sql
from tabwright.operators.scoring import class_count_aggregates
from tabwright.operators.selection import (
    DISCRETE_SCORES,
    MI_RATIO,
    SELECTED,
    FEATURE_EVALUATION_SCHEMA,
    ChiSquaredSelector,
    SelectorModel,
    FeatureEvaluation,
    evaluate_continuous_features,
    evaluate_discrete_features,
    score_cross_indicators,
)
from tabwright.operators.target_encoding import TargetEncoderSweep
from tabwright.plans.datasets import PASSENGERS, RawTableSpec, TrainTest
from tabwright.sources.workspace import checkpoint, create_local_dataframe

# Target encodings use a lower mutual information threshold than the other blocks.
TARGET_MI_RATIO = 0.01

_ROW_COUNT_COL = "_n_rows"


@dataclass(eq=False)
class RankedSweep(Learned):
    """Adds sweep features as arrays named by ``prefix``, keyed by ordinal codes and the ``within`` SQL expressions."""

    ranks: Vocabularies
    sweep: SweepFeaturesModel
    prefix: str
    within: Mapping[str, str] = field(default_factory=dict)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoded_df = self.ranks.attach_codes(with_columns(dataset, self.within))
        return self.sweep.attach_packed(encoded_df, self.prefix).drop(
            *self.ranks.code_columns.values()
        )


@dataclass(frozen=True)
class BlockFeatures:
    """SQL expressions for the selected features by name, over the cleaned columns and those added by ``helper``."""

    formulas: Mapping[str, str]
    helper: RankedSweep | None = None


class FeatureBlock(NamedTuple):
    """A fitted feature stage, with a ``report`` of each candidate's scores and selection status."""

    on_train: BlockFeatures
    on_test: BlockFeatures
    report: DataFrame

    @property
    def names(self) -> list[str]:
        return list(self.on_train.formulas)


def add_features(
    df: DataFrame, blocks: Sequence[BlockFeatures], keep_cols: Sequence[str]
) -> DataFrame:
    """Select the ``keep_cols`` present in ``df``, followed by each block's features, deduplicated by name."""
    exprs = {name: quote(name) for name in keep_cols if name in df.columns}
    for block in blocks:
        df, exprs = block.helper.transform(df) if block.helper else df, exprs | dict(
            block.formulas
        )
    return project(df, exprs)


def add_train_test_features(
    cleaned: TrainTest, blocks: Sequence[FeatureBlock], keep_cols: Sequence[str]
) -> TrainTest:
    return TrainTest(
        add_features(cleaned.train, [block.on_train for block in blocks], keep_cols),
        add_features(cleaned.test, [block.on_test for block in blocks], keep_cols),
    )


def derived_features(
    train_df: DataFrame,
    blocks: Sequence[FeatureBlock],
    table: RawTableSpec = PASSENGERS,
) -> DerivedFeatures:
    """Express the features added by the blocks as a function of a cleaned training row's discrete features and fold."""
    key_exprs = {name: quote(name) for name in _get_discrete_features(train_df, table)}
    keyed_blocks = []
    for features in (block.on_train for block in blocks):
        key_exprs |= features.helper.within if features.helper else {}
        new_exprs = {
            name: sql
            for name, sql in features.formulas.items()
            if name not in train_df.columns
        }
        keyed_blocks.append(
            BlockFeatures(
                new_exprs, features.helper and replace(features.helper, within={})
            )
        )
    names = list(
        dict.fromkeys(name for features in keyed_blocks for name in features.formulas)
    )
    return DerivedFeatures(
        names, key_exprs, lambda df: add_features(df, keyed_blocks, df.columns)
    )


class DiscreteCounts(NamedTuple):
    """Cleaned row counts by discrete features, label and fold, shared across stages to avoid most table scans.

    ``fold`` is the SQL expression for a training row's fold index.
    """

    counts: TrainTest
    ranks: OrdinalEncoderModel
    fold: str

    @classmethod
    def of(cls, cleaned: TrainTest, table: RawTableSpec = PASSENGERS) -> DiscreteCounts:
        label = table.roles.label
        fold_expr = fold_index_sql(cleaned.train, table.roles.row_id)
        union_df = cleaned._replace(
            train=with_columns(cleaned.train, {"fold": fold_expr})
        ).stacked()
        counts_df = checkpoint(
            aggregate(
                union_df,
                [*_get_discrete_features(union_df, table), label, "fold"],
                {_ROW_COUNT_COL: "count(1)"},
            )
        )
        counts = TrainTest(
            counts_df.filter("fold IS NOT NULL"),
            counts_df.filter("fold IS NULL").drop(label, "fold"),
        )
        return cls(counts, fit_ordinal_encoder(counts.train, table), fold_expr)


def _get_discrete_features(df: DataFrame, table: RawTableSpec) -> list[str]:
    return [
        name
        for name in table.roles.features(df)
        if name in table.roles.categorical or name == table.binned
    ]


def cross_stage(
    cleaned: TrainTest, tally: DiscreteCounts, table: RawTableSpec = PASSENGERS
) -> FeatureBlock:
    """Fit stage 1: select from the base features and the one-hot encoded pairwise crosses of discrete features."""
    label = table.roles.label
    features = table.roles.features(cleaned.train)
    discrete_cols = _get_discrete_features(cleaned.train, table)
    sum_exprs = {
        "train_sum": "DOUBLE(set0 + set1)",
        "test_sum": "DOUBLE(set_unlabelled)",
    }
    indicators_df = with_columns(
        score_cross_indicators(
            tally.counts.stacked(), discrete_cols, label, weight=_ROW_COUNT_COL
        ),
        sum_exprs,
    )
    scores_df = _score_base_features(cleaned.stacked(), features, label).unionByName(
        indicators_df, allowMissingColumns=True
    )
    report_df = with_columns(
        evaluate_discrete_features(scores_df), {"selected": f"outcome = '{SELECTED}'"}
    )

    # An indicator must cover over 1% of the rows to pass the variance filter, so each cross yields fewer than 100.
    selected_rows = (
        report_df.filter("selected").select("feature", "cross", "crossed").collect()
    )
    pairs = {cross_name(pair): pair for pair in combinations(discrete_cols, 2)}
    dtypes = dict(cleaned.train.dtypes)
    exprs = {
        name: quote(name) for name in features if (name, None, None) in selected_rows
    }
    for name, cross, cross_value in sorted(row for row in selected_rows if row.cross):
        exprs[name] = cross_indicator(
            {column: dtypes[column] for column in pairs[cross]}, cross_value
        )
    summary_df = report_df.select(
        "feature", "variance", "chi2", "mi", "selected", *sum_exprs
    )
    return FeatureBlock(BlockFeatures(exprs), BlockFeatures(exprs), summary_df)


def _score_base_features(
    union_df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    long_df = melt_numbers(union_df, features, quote(label)).filter("value IS NOT NULL")
    counts_df = aggregate(
        long_df, [COLUMN_INDEX, "value"], class_count_aggregates(label)
    )
    masked_df = with_columns(
        counts_df,
        {"value": "IF(n0 + n1 > 0, value, NULL)", "in_test": "value * n_unlabelled"},
    )
    sum_exprs = {"train_sum": "sum(value * (n0 + n1))", "test_sum": "sum(in_test)"}
    return attach_column_names(
        aggregate(masked_df, [COLUMN_INDEX], DISCRETE_SCORES | sum_exprs), features
    ).drop(COLUMN_INDEX)


def fit_ordinal_encoder(
    train_df: DataFrame, table: RawTableSpec = PASSENGERS
) -> OrdinalEncoderModel:
    """Fit the encoder for stages 2 and 3, which maps each category to its rank among the cleaned training values."""
    return OrdinalEncoder(table.roles.categorical).fit(train_df)


def choose_group_keys(
    encoded_train_df: DataFrame, table: RawTableSpec = PASSENGERS, weight: str = "1L"
) -> SelectorModel:
    """Fit a chi-squared selector to choose which categorical columns to use as grouping keys."""
    selector = ChiSquaredSelector(
        table.roles.categorical, table.roles.label, min_variance=None, weight=weight
    )
    return selector.fit(encoded_train_df)


def group_stage(
    cleaned: TrainTest, tally: DiscreteCounts, table: RawTableSpec = PASSENGERS
) -> FeatureBlock:
    """Fit stage 2: select from the statistics of all other features, grouped by each selected key."""
    roles = table.roles
    encoder = tally.ranks
    encoded_counts = tally.counts.map(tally.ranks.transform)
    group_keys = choose_group_keys(encoded_counts.train, table, _ROW_COUNT_COL).selected
    if not group_keys:
        return FeatureBlock(
            BlockFeatures({}), BlockFeatures({}), _build_selection_report(cleaned, [])
        )
    sweep = GroupStatisticsSweep(group_keys, roles.numeric, roles.categorical).fit(
        encoder.transform(cleaned.train)
    )
    evaluations = _evaluate_sweep_features(
        [(sweep, encoded_counts.stacked())], roles.label, "mode", MI_RATIO
    )
    selected_features = _build_keyed_features("_groups", sweep, encoder, evaluations)
    return FeatureBlock(
        selected_features,
        selected_features,
        _build_selection_report(cleaned, evaluations),
    )


def target_stage(
    cleaned: TrainTest, tally: DiscreteCounts, table: RawTableSpec = PASSENGERS
) -> FeatureBlock:
    """Fit stage 3: select from the extended out-of-fold target statistics of every categorical column."""
    roles = table.roles
    encoder = tally.ranks
    encoded_counts = tally.counts.map(tally.ranks.transform)
    statistics = StatisticsSpec(categorical=[roles.label], extension="key")
    target_model = TargetEncoderSweep(
        roles.categorical, statistics, weight=_ROW_COUNT_COL
    ).fit(encoded_counts.train)
    target_model.by_fold.lookup.measure()
    by_fold = target_model.by_fold
    by_key = target_model.by_key
    evaluations = _evaluate_sweep_features(
        [(by_fold, encoded_counts.train), (by_key, encoded_counts.test)],
        roles.label,
        "mean",
        TARGET_MI_RATIO,
    )
    keys = [key for key, names in by_fold.features.items() for _ in names]
    key_column_expr = (
        f"map_from_arrays({literal(by_fold.names)}, {literal(keys)})[feature]"
    )
    return FeatureBlock(
        _build_keyed_features(
            "_targets", by_fold, encoder, evaluations, fold=tally.fold
        ),
        _build_keyed_features("_targets", by_key, encoder, evaluations),
        with_columns(
            _build_selection_report(cleaned, evaluations),
            {"key_column": key_column_expr},
        ),
    )


def _evaluate_sweep_features(
    sweep_inputs: Sequence[tuple[SweepFeaturesModel, DataFrame]],
    label: str,
    fill_strategy: Literal["mode", "mean"],
    mi_ratio: float,
) -> list[FeatureEvaluation]:
    """Evaluate a sweep's features from the per-class row counts of each feature value."""
    names = sweep_inputs[0][0].names
    count_exprs = class_count_aggregates(label, _ROW_COUNT_COL)
    union_df = None
    for sweep, df in sweep_inputs:
        labelled_df = (
            df if label in df.columns else with_columns(df, {label: "INT(NULL)"})
        )
        entries_df = sweep.entries(
            sweep.count_rows(labelled_df, count_exprs), "right"
        ).select(COLUMN_INDEX, "value", *count_exprs)
        union_df = entries_df if union_df is None else union_df.union(entries_df)
    counts_df = aggregate(
        union_df,
        [COLUMN_INDEX, "value"],
        {column: f"sum({column})" for column in count_exprs},
    )
    return evaluate_continuous_features(
        counts_df, names, fill_strategy, mi_ratio=mi_ratio
    )


def _build_selection_report(
    cleaned: TrainTest, evaluations: Sequence[FeatureEvaluation]
) -> DataFrame:
    return create_local_dataframe(
        cleaned.train.sparkSession, evaluations, FEATURE_EVALUATION_SCHEMA
    )


def _build_keyed_features(
    prefix: str,
    sweep: SweepFeaturesModel,
    encoder: OrdinalEncoderModel,
    evaluations: Sequence[FeatureEvaluation],
    **key_exprs: str,
) -> BlockFeatures:
    """Build the expressions for a sweep's selected features, with nulls imputed."""
    fill_values = {
        evaluation.feature: evaluation.fill
        for evaluation in evaluations
        if evaluation.selected
    }
    selected_sweep = replace(
        sweep.only(fill_values), key_values=encoder.vocabularies.code_columns
    )
    exprs = {
        name: f"coalesce({sql}, {literal(fill_values[name])})"
        for name, sql in selected_sweep.unpacking(prefix).items()
    }
    return BlockFeatures(
        exprs, RankedSweep(encoder.vocabularies, selected_sweep, prefix, key_exprs)
    )
