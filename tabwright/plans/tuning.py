"""Resumable hyperparameter grid search and trial log analysis."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tabwright.boosting.params import PARAMETER_TYPES, BoostingParams
from tabwright.boosting.trainer import FitSpec, TrainingSet
from tabwright.functions.metrics import CONFUSION_CELLS
from tabwright.operators.correlation import grouped_correlations, correlation_rank_sql
from tabwright.operators.imputation import fill_constant
from tabwright.operators.reshape import with_columns
from tabwright.operators.trials import (
    best_and_worst,
    format_confusion_matrix,
    find_pending_combinations,
)
from tabwright.plans.training import IN_TRAIN_SPLIT, LabelledDataset, evaluate_splits
from tabwright.session import run_concurrently
from tabwright.sources.tables import write_table
from tabwright.sources.trial_log import TrialLog
from tabwright.sources.workspace import checkpoint_with_metrics, create_local_dataframe

# Trial log columns to analyze. The two sampling ratios are excluded because they rarely vary within a search.
TUNED_PARAMS = (
    "epoch",
    "reg_lambda",
    "gamma",
    "cover",
    "learning_rate",
    "quantiles",
    "tree_height",
)
ANALYSIS_COLUMNS = (*TUNED_PARAMS, "time_s", "acc", "pre", "spe", "f1")

logger = logging.getLogger(__name__)


def grid_search(
    data: LabelledDataset,
    param_grid: Mapping[str, Sequence[float]],
    log_path: str,
    initial_log_df: DataFrame | None = None,
    trials_at_once: int = 16,
) -> DataFrame:
    """Run every ``param_grid`` combination not yet logged, all on the same split, and return the new trials.

    A missing log is created empty, or as a copy of ``initial_log_df``. Each trial is appended as soon as it finishes,
    so an interruption loses only the trials in progress. The rows are packed once for the whole search. Trials in a
    batch share passes over the data, and ``time_s`` is a trial's share of the time for the passes it took part in.
    Parameters omitted from the grid keep their defaults.
    """
    spark = data.rows.sparkSession
    log = TrialLog(spark, log_path).create_if_absent(initial_log_df)
    metric_exprs = "count(1)", "max(epoch)", "collect_set(sample_ratio)"
    pending_df, (n_pending, max_trees, sample_ratios) = checkpoint_with_metrics(
        _find_pending_trials(log, param_grid), *metric_exprs
    )
    logger.info("%d trials to run", n_pending)
    if not n_pending:
        return create_local_dataframe(spark, [], log.schema)

    data, completed_trials = data.split(), []
    max_tree_specs = [
        FitSpec(
            data.features, BoostingParams(max_trees, sample_ratio=ratio), IN_TRAIN_SPLIT
        )
        for ratio in sample_ratios
    ]
    # Sort so that trials differing only in tree count are adjacent, since they can share trees.
    sorted_df = pending_df.orderBy(*pending_df.drop("epoch").columns, "epoch")
    batch_specs = max_tree_specs * min(n_pending, trials_at_once)
    with TrainingSet(
        data.rows, data.row_id, data.label, batch_specs, derived=data.derived
    ) as training_set:
        for start in range(0, n_pending, trials_at_once):
            trials = [
                BoostingParams(*row)
                for row in sorted_df.offset(start).take(trials_at_once)
            ]
            for trial in _run_trials(data, training_set, trials):
                log.append(trial)
                completed_trials.append([trial[name] for name in log.schema.names])
    return create_local_dataframe(spark, completed_trials, log.schema)


def _find_pending_trials(
    log: TrialLog, param_grid: Mapping[str, Sequence[float]]
) -> DataFrame:
    full_grid = {
        name: [default] for name, default in asdict(BoostingParams()).items()
    } | dict(param_grid)
    entries = [
        (0, name, float(value))
        for name, values in full_grid.items()
        for value in values
    ]
    for _, name, value in entries:
        # Fail fast on an invalid name or value, rather than hours into the search.
        BoostingParams.from_mapping({name: value})
    grid_df = create_local_dataframe(
        log.spark, entries, "search_id bigint, param_name string, param_value double"
    )
    log_df = with_columns(log.read(), {"search_id": "0L"})
    return find_pending_combinations(grid_df, log_df, PARAMETER_TYPES).select(
        *PARAMETER_TYPES
    )


def _run_trials(
    data: LabelledDataset, training_set: TrainingSet, trials: Sequence[BoostingParams]
) -> Iterator[dict]:
    holdout = data._replace(rows=data.rows.filter(f"NOT ({IN_TRAIN_SPLIT})"))
    result_iter = training_set.fit(
        [FitSpec(data.features, params, IN_TRAIN_SPLIT) for params in trials]
    )
    for _, n_trials in sorted(Counter(params.epoch for params in trials).items()):
        fit_results = list(islice(result_iter, n_trials))
        metrics_df = evaluate_splits(
            holdout, {result.position: result.forest for result in fit_results}
        )
        metrics = {(row.model_id, row["split"]): row for row in metrics_df.collect()}
        for i, _, seconds in fit_results:
            yield _build_log_row(
                trials[i], seconds, metrics[i, "test"], metrics[i, "validation"]
            )


def _build_log_row(
    params: BoostingParams, seconds: float, test_metrics: Row, validation_metrics: Row
) -> dict:
    confusion_matrix = format_confusion_matrix(
        *(test_metrics[cell] for cell in CONFUSION_CELLS)
    )
    extra_fields = {
        "time_s": seconds,
        "confusion": confusion_matrix,
        "validation_acc": validation_metrics.acc,
    }
    return asdict(params) | test_metrics.asDict() | extra_fields


def get_best_params(log_df: DataFrame, metric: str = "acc") -> BoostingParams:
    """Return the top-scoring trial's parameters. Missing scores count as 0; the lowest parameter values break ties."""
    best_trial = (
        fill_constant(log_df, [metric])
        .orderBy(F.desc(metric), *PARAMETER_TYPES)
        .select(*PARAMETER_TYPES)
        .first()
    )
    if best_trial is None:
        raise ValueError("the log has no trial")
    return BoostingParams(*best_trial)


def add_trial_ids(log_df: DataFrame) -> DataFrame:
    """Add the ``search_id`` and ``trial_id`` columns required for analysis to a single search's log, if missing."""
    id_exprs = {
        "search_id": "0L",
        "trial_id": f"xxhash64({', '.join(PARAMETER_TYPES)}, time_s)",
    }
    return with_columns(
        log_df,
        {name: sql for name, sql in id_exprs.items() if name not in log_df.columns},
    )


def best_and_worst_trials(log_df: DataFrame, k: int = 5) -> DataFrame:
    """Return each search's top k and bottom k trials by accuracy, treating missing values as 0."""
    output_cols = ["trial_id", "acc", "f1", *TUNED_PARAMS]
    trials_df = fill_constant(log_df.select("search_id", *output_cols), ["acc", "f1"])
    return best_and_worst(trials_df, ["search_id"], "acc", "trial_id", k).select(
        "search_id", "side", "place", *output_cols
    )


def analyze_trials(log_df: DataFrame, folder: str) -> DataFrame:
    """Per search, rank the log's columns by their correlation with ``acc`` and with ``f1``. Missing values count as 0.

    Writes each search's full ``correlations`` matrix and its ``best_and_worst`` trials under ``folder``.
    """
    correlations_df = grouped_correlations(
        fill_constant(log_df, ANALYSIS_COLUMNS), ["search_id"], ANALYSIS_COLUMNS
    )
    matrix_df, _ = run_concurrently(
        log_df.sparkSession,
        lambda: write_table(correlations_df, f"{folder}/correlations"),
        lambda: write_table(best_and_worst_trials(log_df), f"{folder}/best_and_worst"),
    )
    metric_corr_df = matrix_df.filter("column_a IN ('acc', 'f1')").toDF(
        "search_id", "metric", "column_name", "n_trials", "r"
    )
    return with_columns(
        metric_corr_df,
        {"place": correlation_rank_sql("r", "column_name", ["search_id", "metric"])},
    )
