"""Queries over hyperparameter search grids and trial logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.boosting.params import PARAMETER_TYPES
from tabwright.operators.trials import parse_confusion_matrix, find_pending_combinations
from tabwright.plans.tuning import analyze_trials, best_and_worst_trials
from tabwright.sources.tables import read_table
from tabwright.sources.workspace import make_unique_path


def pending_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parameter combinations that each search has not run yet."""
    return find_pending_combinations(
        read_table(spark, data_dir, "search_grids"),
        read_table(spark, data_dir, "trial_log"),
        PARAMETER_TYPES,
    )


def analyze_trial_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Correlate hyperparameters and trial metrics with accuracy and F1 for each search."""
    return analyze_trials(
        read_table(spark, data_dir, "trial_log"),
        output or make_unique_path(spark, "trial-analysis"),
    )


def top_bottom_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five and bottom five trials by accuracy for each search."""
    return best_and_worst_trials(read_table(spark, data_dir, "trial_log"))


def trial_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each trial's confusion matrix string into its four counts and derive recall, which is not logged."""
    return parse_confusion_matrix(
        read_table(spark, data_dir, "trial_log")
        .select("trial_id", "confusion")
        .distinct()
    ).drop("confusion")
