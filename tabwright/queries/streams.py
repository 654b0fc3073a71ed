"""Queries that run a streaming job over a table's currently available data and return the output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators.evaluation import build_label_lookup
from tabwright.queries.inputs import (
    ID,
    LABEL,
    load_stored_forest,
    load_train_passengers,
)
from tabwright.sources.tables import read_table, stream_table
from tabwright.sources.workspace import make_unique_path
from tabwright.streaming import models, passengers
from tabwright.streaming.sinks import Destination


def _resolve_destination(
    spark: SparkSession, output: str | None, name: str
) -> Destination:
    return Destination(output or make_unique_path(spark, name))


def stream_manifest_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert manifest lines into the training passengers and return the latest records with their source lines."""
    lines_df = stream_table(spark, data_dir, "manifest_lines")
    initial_df = read_table(spark, data_dir, "passengers_train")
    return (
        passengers.upsert_manifest(
            lines_df, initial_df, _resolve_destination(spark, output, "passengers")
        )
        .finish()
        .drop("exported_at")
    )


def stream_apply_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the binning, imputation and ticket statistics fitted on the training set to streaming test passengers."""
    stream_df = stream_table(spark, data_dir, "passengers_test")
    train_df = read_table(spark, data_dir, "passengers_train")
    return passengers.prepare_passenger_stream(
        stream_df, train_df, _resolve_destination(spark, output, "prepared")
    ).finish()


def stream_group_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally aggregate the survival rate and fare statistics per ticket from streaming training passengers."""
    return passengers.track_ticket_statistics(
        stream_table(spark, data_dir, "passengers_train"),
        _resolve_destination(spark, output, "tickets"),
    ).finish()


def stream_score_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score streaming feature rows with the latest stored forest."""
    stream_df = stream_table(spark, data_dir, "feature_rows")
    forest = load_stored_forest(spark, data_dir, latest=True)
    return models.score_rows(
        stream_df, "row_id", forest, _resolve_destination(spark, output, "scores")
    ).finish()


def stream_daily_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate streaming predictions per entrant and day."""
    labels = build_label_lookup(
        load_train_passengers(spark, data_dir, LABEL), ID, LABEL
    )
    return models.compute_daily_metrics(
        stream_table(spark, data_dir, "submissions"),
        labels,
        LABEL,
        _resolve_destination(spark, output, "daily-metrics"),
    ).finish()


def append_trial_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate incoming trials and append them to a durable log."""
    return models.log_trials(
        stream_table(spark, data_dir, "trial_log"),
        _resolve_destination(spark, output, "trial-log"),
    ).finish()


def stream_trial_leaderboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the progress and best trial of each running search."""
    trials_df = stream_table(spark, data_dir, "trial_log")
    return models.track_leaderboard(
        trials_df, _resolve_destination(spark, output, "leaderboard")
    ).finish()
