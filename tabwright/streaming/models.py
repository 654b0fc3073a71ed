"""Streaming jobs that score rows, evaluate submissions and track completed trials.

Duplicates are detected however late they arrive, so these jobs keep one small state entry per distinct row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabwright.boosting.params import PARAMETER_TYPES
from tabwright.boosting.prediction import predict
from tabwright.functions.metrics import CONFUSION_CELLS, METRIC_EXPRS, confusion_counts
from tabwright.functions.sql import quote
from tabwright.operators.lookup import Lookup
from tabwright.operators.reshape import aggregate, nan_to_null, select, with_columns
from tabwright.sources.forests import StoredForests
from tabwright.sources.keyed_table import BATCH_COLUMN, KeyedTable
from tabwright.sources.workspace import checkpoint, create_local_dataframe
from tabwright.streaming.repeats import deduplicate_stream
from tabwright.streaming.sinks import (
    Destination,
    StreamingJob,
    append_batches,
    append_rows,
    upsert_aggregates,
)

_UTC_DAY = "date_from_unix_date(INT(floor(unix_seconds(sent_at) / 86400)))"
_DAILY_SCHEMA = "entrant string, sent_day date, tn bigint, fp bigint, fn bigint, tp bigint, acc double"


def score_rows(
    stream: DataFrame, id_col: str, forest: StoredForests, to: Destination
) -> StreamingJob:
    """Score a stream with a single stored forest and append each row's ID, ``probability`` and ``prediction``."""

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return select(
            forest.with_only_forest(predict, batch_df),
            id_col,
            "probability",
            "prediction",
        )

    return append_batches(stream, score_batch, to)


def compute_daily_metrics(
    submissions: DataFrame, labels: Lookup, label_col: str, to: Destination
) -> StreamingJob:
    """Maintain confusion counts and accuracy per entrant and UTC day. Duplicate submissions are counted once."""
    keys = ["entrant", "sent_day"]

    def merge_counts(stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        combined_df = stored_df.drop("acc").unionByName(changes_df.drop(BATCH_COLUMN))
        return with_columns(
            aggregate(
                combined_df, keys, {cell: f"sum({cell})" for cell in CONFUSION_CELLS}
            ),
            {"acc": METRIC_EXPRS["acc"]},
        )

    table = KeyedTable(
        to.folder,
        create_local_dataframe(submissions.sparkSession, [], _DAILY_SCHEMA),
        merge_counts,
        to.compact_at,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df if labels.is_small else checkpoint(batch_df)
        joined_df = labels.narrowed_to(batch_df).attach(batch_df)
        labelled_df = with_columns(
            joined_df.filter(f"{quote(label_col)} IS NOT NULL"), {"sent_day": _UTC_DAY}
        )
        table.upsert(
            aggregate(labelled_df, keys, confusion_counts(quote(label_col), "guess")),
            batch_id,
        )

    deduplicated_df = deduplicate_stream(
        submissions.filter("guess IN (0, 1)"), submissions.columns
    )
    return StreamingJob(
        to.start(deduplicated_df.writeStream.foreachBatch(upsert_batch)),
        table.read,
        [table],
    )


def log_trials(trials: DataFrame, to: Destination) -> StreamingJob:
    """Append trials to a durable log, deduplicating by ``trial_id`` and converting NaN to null."""
    return append_rows(deduplicate_stream(nan_to_null(trials), ["trial_id"]), to)


def track_leaderboard(trials: DataFrame, to: Destination) -> StreamingJob:
    """Maintain each search's trial count, distinct parameter combination count, latest trial time and best trial."""
    # Streaming does not support distinct counts. Explode each row into two, one keyed by trial ID and one by
    # parameter combination, so that a single deduplication followed by plain counts gives both distinct counts.
    exploded_df = with_columns(
        trials, {"is_trial": "explode(array(true, false))"}
    ).selectExpr(
        "search_id",
        "is_trial",
        "IF(is_trial, trial_id, NULL) AS trial_id",
        *(f"IF(is_trial, NULL, {name} + 0) AS {name}" for name in PARAMETER_TYPES),
        "logged_at",
        "coalesce(nanvl(acc, NULL), 0D) AS acc",
    )
    deduplicated_df = deduplicate_stream(
        exploded_df, ["search_id", "trial_id", *PARAMETER_TYPES]
    )
    best_trial_expr = "(min(struct(-acc, trial_id, acc)) FILTER (WHERE is_trial))"
    agg_exprs = {
        "n_trials": "count_if(is_trial)",
        "n_combinations": "count_if(NOT is_trial)",
        "last_logged_at": "max(logged_at)",
        "best_trial_id": f"{best_trial_expr}.trial_id",
        "best_acc": f"{best_trial_expr}.acc",
    }
    return upsert_aggregates(
        aggregate(deduplicated_df, ["search_id"], agg_exprs), ["search_id"], to
    )
