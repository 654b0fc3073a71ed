"""Streaming sinks. Each sink checkpoints to its own directory and can be restarted from it at any point."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tabwright.functions.sql import quote_all
from tabwright.operators.ordering import window
from tabwright.operators.reshape import with_columns
from tabwright.sources import files
from tabwright.sources.keyed_table import BATCH_COLUMN, KeyedTable
from tabwright.sources.workspace import create_local_dataframe


class Destination(NamedTuple):
    """Output location, trigger and compaction settings for a streaming sink.

    Attributes:
        folder: base directory for the job's output (``table``) and checkpoint (``progress``).
        every: processing-time trigger interval, such as ``"1 minute"``. If unset, the job processes all
            available input and then stops.
        compact_at: compaction threshold for keyed tables; see ``KeyedTable``.
    """

    folder: str
    every: str | None = None
    compact_at: float = 0.25

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )


class StreamingJob(NamedTuple):
    """A started streaming query, a reader for its current output, and the keyed ``tables`` it maintains."""

    query: StreamingQuery
    read: Callable[[], DataFrame]
    tables: Sequence[KeyedTable] = ()

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, compact its keyed tables and return the output."""
        self.query.awaitTermination()
        for table in self.tables:
            table.compact()
        return self.read()


def create_empty_batch(stream_df: DataFrame) -> DataFrame:
    """Create an empty batch DataFrame with the schema of ``stream_df``."""
    return create_local_dataframe(stream_df.sparkSession, [], stream_df.schema)


def append_rows(stream_df: DataFrame, destination: Destination) -> StreamingJob:
    """Append the stream to a Parquet table with exactly-once semantics."""
    path = f"{destination.folder}/table"
    query = destination.start(
        stream_df.writeStream.format("parquet").option("path", path)
    )
    return StreamingJob(
        query,
        lambda: stream_df.sparkSession.read.schema(stream_df.schema).parquet(path),
    )


def append_batches(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    destination: Destination,
) -> StreamingJob:
    """Apply a batch-only ``transform`` to each micro-batch and append the result.

    Each micro-batch overwrites its own partition directory, so replays are idempotent.
    """
    spark = stream_df.sparkSession
    path = f"{destination.folder}/table"
    empty_df = transform(create_empty_batch(stream_df))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        transform(batch_df).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    def read_output() -> DataFrame:
        return (
            spark.read.schema(empty_df.schema).parquet(path).drop("batch")
            if files.exists(spark, path)
            else empty_df
        )

    return StreamingJob(
        destination.start(stream_df.writeStream.foreachBatch(write_batch)), read_output
    )


def newest_rows(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by the ``version`` columns. Null or missing versions rank as oldest."""
    rank_expr = f"row_number() OVER ({window(keys, [f'{name} DESC NULLS LAST' for name in version])})"
    ranked_df = with_columns(
        stored.unionByName(changes, allowMissingColumns=True), {"_rank": rank_expr}
    )
    return ranked_df.filter("_rank = 1").selectExpr(*quote_all(stored.columns))


def upsert_aggregates(
    aggregated_df: DataFrame, keys: Sequence[str], destination: Destination
) -> StreamingJob:
    """Upsert the latest row per key of a streaming aggregation. Only changed keys are written to the table."""
    merge_latest = partial(newest_rows, keys=keys, version=[BATCH_COLUMN])
    table = KeyedTable(
        destination.folder,
        create_empty_batch(aggregated_df),
        merge_latest,
        destination.compact_at,
    )
    return StreamingJob(
        destination.start(
            aggregated_df.writeStream.outputMode("update").foreachBatch(table.upsert)
        ),
        table.read,
        [table],
    )
