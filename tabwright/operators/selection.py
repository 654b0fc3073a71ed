"""Feature selection: a variance threshold, followed by a significance test and a mutual information threshold.

A feature is informative if its mutual information exceeds ``mi_ratio`` times the mean over all features that
passed the variance threshold, whether or not they pass the significance test.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from tabwright.functions.derive import build_crosses
from tabwright.functions.sql import array, literal, quote
from tabwright.operators.base import Learned, Learner
from tabwright.operators.neighbors import neighbor_mi_from_cells
from tabwright.operators.reshape import (
    COLUMN_INDEX,
    aggregate,
    column_name,
    attach_column_names,
    select,
    with_columns,
)
from tabwright.operators.scoring import (
    ALPHA,
    MIN_VARIANCE,
    anova_from_cells,
    cell_chi2,
    cell_mutual_information,
    cell_variance,
    chi2_p_value,
    class_count_aggregates,
    count_column_names,
    exceeds_variance,
    aggregate_value_cells,
)
from tabwright.session import run_concurrently
from tabwright.sources.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    create_local_dataframe,
)

MI_RATIO = 0.1
SELECTED = "selected"

_COUNT_COLUMNS = count_column_names()
DISCRETE_SCORES = {
    "variance": cell_variance(_COUNT_COLUMNS),
    "has_negative": "min(value) < 0",
    "chi2": cell_chi2(_COUNT_COLUMNS),
    "mi": cell_mutual_information(_COUNT_COLUMNS),
}


def evaluate_discrete_features(
    scores_df: DataFrame,
    min_variance: float | None = MIN_VARIANCE,
    alpha: float = ALPHA,
    mi_ratio: float = MI_RATIO,
) -> DataFrame:
    """Add ``outcome`` and ``mi_cut`` to a table of ``DISCRETE_SCORES``. Low-variance features get null ``chi2`` and ``mi``."""
    passes_variance = (
        "true" if min_variance is None else exceeds_variance("variance", min_variance)
    )
    masked_df = with_columns(
        scores_df,
        {
            "_passes": passes_variance,
            **{s: f"IF({passes_variance}, {s}, NULL)" for s in ("chi2", "mi")},
        },
    )
    checkpointed_df, (mean_mi,) = checkpoint_with_metrics(masked_df, "avg(mi)")
    mi_threshold = f"DOUBLE({literal(None if mean_mi is None else mi_ratio * mean_mi)})"
    outcome = f"""CASE
        WHEN NOT _passes THEN 'low_variance'
        WHEN has_negative THEN 'negative'
        WHEN NOT coalesce({chi2_p_value("chi2")} < {literal(alpha)}, false) THEN 'not_significant'
        WHEN mi <= {mi_threshold} THEN 'low_information'
        ELSE '{SELECTED}' END"""
    return with_columns(
        checkpointed_df, {"outcome": outcome, "mi_cut": mi_threshold}
    ).drop("_passes")


@dataclass(eq=False)
class ChiSquaredSelector(Learner):
    """Selects columns that pass the variance threshold, the chi-squared test and the mutual information threshold.

    ``min_variance=None`` skips the variance check. ``weight`` is a SQL expression for each row's frequency weight.
    """

    columns: Sequence[str]
    label: str
    min_variance: float | None = MIN_VARIANCE
    alpha: float = ALPHA
    mi_ratio: float = MI_RATIO
    weight: str = "1L"

    def _fit(self, dataset: DataFrame) -> SelectorModel:
        cells_df = aggregate_value_cells(
            dataset, self.columns, self.label, weight=self.weight
        )
        scores_df = aggregate(cells_df, [COLUMN_INDEX], DISCRETE_SCORES)
        report_df = evaluate_discrete_features(
            attach_column_names(scores_df, self.columns).drop(COLUMN_INDEX),
            self.min_variance,
            self.alpha,
            self.mi_ratio,
        )
        report_rows = report_df.collect()
        selected = {row.feature for row in report_rows if row.outcome == SELECTED}
        report_df = create_local_dataframe(
            dataset.sparkSession, report_rows, report_df.schema
        )
        return SelectorModel(
            self.columns, [name for name in self.columns if name in selected], report_df
        )


@dataclass(eq=False)
class AnovaSelector(Learner):
    """Selects non-constant continuous columns that pass the F-test and the k-NN mutual information threshold.

    Missing values are imputed with the training ``"mode"`` or ``"mean"``, both before scoring and in ``transform``.
    """

    columns: Sequence[str]
    label: str
    fill: Literal["mode", "mean"] = "mean"
    alpha: float = ALPHA
    mi_ratio: float = MI_RATIO

    def _fit(self, dataset: DataFrame) -> SelectorModel:
        cells_df = with_columns(
            aggregate_value_cells(dataset, self.columns, self.label, gaps=True),
            {"n_unlabelled": "0L"},
        )
        evaluations = evaluate_continuous_features(
            cells_df, self.columns, self.fill, self.alpha, self.mi_ratio
        )
        fill_values = {
            evaluation.feature: evaluation.fill
            for evaluation in evaluations
            if evaluation.selected
        }
        return SelectorModel(
            self.columns,
            list(fill_values),
            create_local_dataframe(
                dataset.sparkSession, evaluations, FEATURE_EVALUATION_SCHEMA
            ),
            fill_values,
        )


@dataclass(eq=False)
class SelectorModel(Learned):
    """Drops the ``candidates`` that were not ``selected``. ``report`` has one row per candidate explaining the outcome."""

    candidates: Sequence[str]
    selected: Sequence[str]
    report: DataFrame
    fills: Mapping[str, float] | None = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        dropped_columns = set(self.candidates) - set(self.selected)
        selected_df = select(
            dataset, *(name for name in dataset.columns if name not in dropped_columns)
        )
        return (
            fill_missing_numeric(selected_df, self.fills) if self.fills else selected_df
        )


def fill_missing_numeric(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    return with_columns(
        df,
        {
            name: f"coalesce(nanvl({quote(name)}, NULL), {literal(value)})"
            for name, value in fill_values.items()
        },
    )


class FeatureEvaluation(NamedTuple):
    """Selection result for one continuous feature. Only non-constant features are imputed and scored."""

    feature: str
    varies: bool = False
    fill: float | None = None
    f_score: float | None = None
    mi: float | None = None
    train_mean: float | None = None
    test_mean: float | None = None
    selected: bool = False


FEATURE_EVALUATION_SCHEMA = (
    "feature string, varies boolean, fill double, f_score double, mi double, "
    "train_mean double, test_mean double, selected boolean"
)


def evaluate_continuous_features(
    cells_df: DataFrame,
    feature_names: Sequence[str],
    fill_strategy: Literal["mode", "mean"],
    alpha: float = ALPHA,
    mi_ratio: float = MI_RATIO,
) -> list[FeatureEvaluation]:
    """Evaluate features from cells ``(_column, value, n0, n1, n_unlabelled)``, one per distinct value or null.

    Unlabelled rows contribute only to ``test_mean``.
    """
    cells_df, observed_filter = (
        checkpoint(cells_df),
        "FILTER (WHERE value IS NOT NULL AND n0 + n1 > 0)",
    )
    fill_sql = {
        "mode": f"(min(struct(-(n0 + n1), value)) {observed_filter}).value",
        "mean": f"try_divide(sum((n0 + n1) * value), sum(n0 + n1) {observed_filter})",
    }[fill_strategy]

    def imputed_mean_sql(n: str) -> str:
        return f"try_divide(sum(({n}) * value) + {fill_sql} * sum(IF(value IS NULL, {n}, 0)), sum({n}))"

    agg_exprs = {
        "varies": f"min(value) {observed_filter} < max(value) {observed_filter}",
        "fill": fill_sql,
        "train_mean": imputed_mean_sql("n0 + n1"),
        "test_mean": imputed_mean_sql("n_unlabelled"),
    }
    non_constant = {
        row[0]: row
        for row in aggregate(cells_df, [COLUMN_INDEX], agg_exprs).collect()
        if row.varies
    }
    if not non_constant:
        return [FeatureEvaluation(name) for name in feature_names]

    fill_values = literal(
        [
            non_constant[i].fill if i in non_constant else None
            for i in range(len(feature_names))
        ]
    )
    imputed_df = cells_df.filter(
        f"n0 + n1 > 0 AND {fill_values}[{COLUMN_INDEX}] IS NOT NULL"
    ).selectExpr(
        COLUMN_INDEX,
        f"coalesce(value, {fill_values}[{COLUMN_INDEX}]) AS value",
        *_COUNT_COLUMNS,
    )
    imputed_df = checkpoint(
        aggregate(
            imputed_df,
            [COLUMN_INDEX, "value"],
            {name: f"sum({name})" for name in _COUNT_COLUMNS},
        )
    )
    anova_results, mi_scores = run_concurrently(
        cells_df.sparkSession,
        lambda: {
            row[0]: row
            for row in anova_from_cells(imputed_df, _COUNT_COLUMNS, alpha).collect()
        },
        lambda: {
            row[0]: row.mi
            for row in neighbor_mi_from_cells(imputed_df, _COUNT_COLUMNS).collect()
        },
    )
    valid_mi_scores = sorted(mi for mi in mi_scores.values() if mi is not None)
    mi_threshold = mi_ratio * sum(valid_mi_scores) / max(len(valid_mi_scores), 1)

    def evaluate_feature(i: int, name: str) -> FeatureEvaluation:
        if i not in non_constant:
            return FeatureEvaluation(name)
        summary, mi = non_constant[i], mi_scores[i]
        selected = anova_results[i].significant and mi is not None and mi > mi_threshold
        return FeatureEvaluation(
            name,
            True,
            summary.fill,
            anova_results[i].f_score,
            mi,
            summary.train_mean,
            summary.test_mean,
            selected,
        )

    return [evaluate_feature(i, name) for i, name in enumerate(feature_names)]


def score_cross_indicators(
    df: DataFrame, columns: Sequence[str], label: str, size: int = 2, weight: str = "1L"
) -> DataFrame:
    """Compute ``DISCRETE_SCORES`` for the one-hot indicators of every ``size``-column cross, without materializing them.

    An indicator is fully described by the per-class counts of rows where it is 1 (``set0``, ``set1``), so counts per
    crossed value replace a column. Rows with a null label contribute only to ``set_unlabelled``. The result also
    includes the indicator's ``feature`` name, its ``cross`` and the ``crossed`` value it encodes.
    """
    cross_exprs = build_crosses(columns, size)
    count_exprs = class_count_aggregates(label, weight)
    # Pre-aggregate identical rows so the crosses are evaluated once per combination rather than per row.
    long_df = aggregate(df, columns, count_exprs).selectExpr(
        *count_exprs,
        f"posexplode(CAST({array(cross_exprs.values())} AS array<string>)) AS ({COLUMN_INDEX}, crossed)",
    )
    count_exprs = {
        "set0": "sum(n0)",
        "set1": "sum(n1)",
        "set_unlabelled": "sum(n_unlabelled)",
    }
    # Every row sets exactly one indicator of the first cross, so that cross also gives the class totals.
    indicators_df, class_totals = checkpoint_with_metrics(
        aggregate(long_df, [COLUMN_INDEX, "crossed"], count_exprs).filter(
            "set0 + set1 > 0"
        ),
        *(
            f"coalesce(sum(IF({COLUMN_INDEX} = 0, set{label}, 0)), 0)"
            for label in (0, 1)
        ),
    )
    stack_sql = f"stack(2, 1D, set0, set1, 0D, {class_totals[0]}L - set0, {class_totals[1]}L - set1) AS (value, n0, n1)"
    cells_df = indicators_df.selectExpr("*", stack_sql).filter("n0 + n1 > 0")
    scores_df = with_columns(
        aggregate(cells_df, indicators_df.columns, DISCRETE_SCORES),
        {"cross": column_name(list(cross_exprs))},
    )
    return with_columns(scores_df, {"feature": "concat(`cross`, '_', crossed)"}).drop(
        COLUMN_INDEX
    )
