"""Streaming jobs for passenger data. None sets a watermark, so late rows are never dropped."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from tabwright.operators.binning import EqualWidthBinner
from tabwright.operators.encoding import OrdinalEncoder
from tabwright.operators.group_stats import KeyMeanEstimator
from tabwright.operators.imputation import ModeImputer
from tabwright.operators.reshape import aggregate, nan_to_null, with_columns
from tabwright.plans.ingestion import LINE_KEY, parse_manifest
from tabwright.session import run_concurrently
from tabwright.sources.csv import OK
from tabwright.sources.keyed_table import KeyedTable
from tabwright.sources.workspace import checkpoint
from tabwright.streaming.sinks import (
    Destination,
    StreamingJob,
    append_batches,
    upsert_aggregates,
    newest_rows,
    create_empty_batch,
)

# Columns that determine the latest version of a passenger record, in order of precedence.
_VERSION = {"exported_at": "timestamp", "file_id": "bigint", "line_no": "int"}


def upsert_manifest(
    lines: DataFrame, passengers: DataFrame, to: Destination
) -> StreamingJob:
    """Upsert new and corrected records from a stream of manifest lines into a copy of ``passengers``.

    The most recently exported line takes precedence, regardless of arrival order. Invalid and malformed lines are
    deduplicated and written to ``quarantine/table``.
    """
    initial_df = with_columns(
        nan_to_null(passengers),
        {name: f"CAST(NULL AS {dtype})" for name, dtype in _VERSION.items()},
    )
    merge_latest = partial(newest_rows, version=_VERSION)
    table = KeyedTable(
        to.folder,
        initial_df,
        partial(merge_latest, keys=["passenger_id"]),
        to.compact_at,
    )
    parsed_df = parse_manifest(lines)
    empty_rejects_df = create_empty_batch(
        parsed_df.select(*_VERSION, "raw_line", "status")
    )
    quarantine = KeyedTable(
        f"{to.folder}/quarantine",
        empty_rejects_df,
        partial(merge_latest, keys=LINE_KEY),
        to.compact_at,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        run_concurrently(
            batch_df.sparkSession,
            lambda: table.upsert(
                batch_df.filter(f"status = '{OK}'").select(initial_df.columns), batch_id
            ),
            lambda: quarantine.upsert(
                batch_df.filter(f"status != '{OK}'").select(empty_rejects_df.columns),
                batch_id,
            ),
        )

    return StreamingJob(
        to.start(parsed_df.writeStream.foreachBatch(upsert_batch)),
        table.read,
        [table, quarantine],
    )


def prepare_passenger_stream(
    stream: DataFrame, train_df: DataFrame, to: Destination
) -> StreamingJob:
    """Bin age, impute fare, encode the port and add ticket statistics, using models fitted on ``train_df``."""
    ticket_model = KeyMeanEstimator(["ticket"], ["fare"]).fit(train_df)
    *models, _ = run_concurrently(
        train_df.sparkSession,
        lambda: EqualWidthBinner(["age"], missing_code=-1).fit(train_df),
        lambda: ModeImputer(["fare"]).fit(train_df),
        lambda: OrdinalEncoder(["embarked"]).fit(train_df),
        ticket_model.lookup.measure,
    )

    def transform_batch(batch_df: DataFrame) -> DataFrame:
        for model in (
            *models,
            replace(
                ticket_model,
                lookup=ticket_model.lookup.narrowed_to(batch_df, ticket_model.on),
            ),
        ):
            batch_df = model.transform(batch_df)
        return batch_df.selectExpr(
            "passenger_id",
            "age AS age_bin",
            "fare",
            "INT(embarked) AS embarked_code",
            "n_train AS ticket_count",
            "fare_mean AS ticket_fare_mean",
        )

    return append_batches(
        stream.select("passenger_id", "age", "fare", "embarked", "ticket"),
        transform_batch,
        to,
    )


def track_ticket_statistics(passengers: DataFrame, to: Destination) -> StreamingJob:
    """Maintain the survival rate and fare statistics for each ticket. State is limited to a few values per ticket."""
    agg_exprs = {
        "n_rows": "count(1)",
        "survived_mean": "avg(survived)",
        "fare_count": "count(fare)",
        "fare_mean": "avg(fare)",
        "fare_var": "IF(count(fare) > 1 AND min(fare) = max(fare), 0D, var_samp(fare))",
        "fare_min": "min(fare)",
        "fare_max": "max(fare)",
    }
    return upsert_aggregates(
        aggregate(
            nan_to_null(passengers).filter("ticket IS NOT NULL"), ["ticket"], agg_exprs
        ),
        ["ticket"],
        to,
    )
