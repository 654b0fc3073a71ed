"""Queries that evaluate the latest predictions submitted by external entrants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.metrics import METRIC_EXPRS
from tabwright.operators.evaluation import (
    compute_confusion_matrix,
    get_latest_guesses,
    compute_classification_metrics,
    build_label_lookup,
)
from tabwright.queries.inputs import ID, LABEL, load_train_passengers
from tabwright.sources.tables import read_table


def _load_latest_guesses(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = build_label_lookup(
        load_train_passengers(spark, data_dir, LABEL), ID, LABEL
    )
    return get_latest_guesses(read_table(spark, data_dir, "submissions"), labels)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each entrant's latest predictions by true and predicted label."""
    return compute_confusion_matrix(
        _load_latest_guesses(spark, data_dir), LABEL, "guess", ["entrant"]
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entrant's accuracy, precision, recall, specificity and F1."""
    count_exprs = {
        "n_graded": f"count(guess) FILTER (WHERE {LABEL} IS NOT NULL)",
        "n_unlabelled": f"count(guess) FILTER (WHERE {LABEL} IS NULL)",
    }
    return compute_classification_metrics(
        _load_latest_guesses(spark, data_dir), LABEL, "guess", ["entrant"], count_exprs
    ).select("entrant", *count_exprs, *METRIC_EXPRS)
