"""A Parquet table with one current row per key, maintained by upserting streaming micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tabwright.operators.reshape import with_columns
from tabwright.sources import files
from tabwright.sources.workspace import create_local_dataframe

# Partition column holding the micro-batch ID of each change.
BATCH_COLUMN = "batch"

# Merges the stored rows with the changes from one or more batches, returning one row per key.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class KeyedTable:
    """A merge-on-read table. Batches are appended to ``changes``, so their write cost is independent of table size.

    ``read`` merges the ``table`` directory with the pending changes. Once those reach ``compact_at`` times the
    table's size in bytes, ``compact`` merges them into it via ``staging``, so an interruption never loses data.
    Both directories record the last batch they include, so no batch is applied twice.

    ``initial`` provides the table's starting rows and schema.
    """

    def __init__(
        self,
        base_dir: str,
        initial: DataFrame,
        merge_fn: MergeFunction,
        compact_at: float = 0.25,
    ):
        self.spark = initial.sparkSession
        self.initial = initial
        self.combine = merge_fn
        self.compact_at = compact_at
        self.path, self._staging, self._changes = (
            f"{base_dir}/{name}" for name in ("table", "staging", "changes")
        )

    def read(self) -> DataFrame:
        """Return the current rows, or the initial rows if no batch has been applied yet."""
        latest_path = max(self.path, self._staging, key=self._last_batch)
        if self._last_batch(latest_path) < 0:
            return self.initial
        if not (pending_batches := self._waiting(after=self._last_batch(latest_path))):
            return self._read(latest_path)
        batch_dirs = map(self._folder_of, pending_batches)
        return self.combine(
            self._read(latest_path),
            self.spark.read.option("basePath", self._changes).parquet(*batch_dirs),
        )

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. Batch IDs start at 0, and replaying the latest batch is safe."""
        if batch_id == 0:
            # This write is idempotent because it does not read the data it overwrites.
            _write(
                self.combine(self.initial, with_columns(changes, {BATCH_COLUMN: "0"})),
                self.path,
                batch_id,
            )
            return
        # Fully evaluate the batch even if it was already applied, since that commits the stream's state store.
        _write(changes, self._folder_of(batch_id), batch_id)
        if files.size(self.spark, self._changes) >= self.compact_at * files.size(
            self.spark, self.path
        ):
            self.compact()

    def compact(self) -> None:
        """Merge pending changes into ``table`` for plain Parquet readers. Must not run concurrently with a batch."""
        self._publish()
        if pending_batches := self._waiting(after=self._last_batch(self.path)):
            _write(self.read(), self._staging, pending_batches[-1])
            self._publish()

    def _publish(self) -> None:
        if (staged_batch_id := self._last_batch(self._staging)) > self._last_batch(
            self.path
        ):
            _write(self._read(self._staging), self.path, staged_batch_id)
            _write(
                create_local_dataframe(self.spark, [], self.initial.schema),
                self._changes,
                staged_batch_id,
            )

    def _waiting(self, after: int) -> range:
        """Return the IDs of the consecutive, fully written batches that follow ``after``."""
        end = after + 1
        while files.is_complete(self.spark, self._folder_of(end)):
            end += 1
        return range(after + 1, end)

    def _folder_of(self, batch_id: int) -> str:
        return f"{self._changes}/{BATCH_COLUMN}={batch_id}"

    def _last_batch(self, path: str) -> int:
        return (files.read_completion_marker(self.spark, path) or {}).get(
            "last_batch", -1
        )

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.initial.schema).parquet(path)


def _write(rows: DataFrame, path: str, last_batch: int) -> None:
    rows.write.mode("overwrite").parquet(path)
    files.mark_complete(rows.sparkSession, path, last_batch=last_batch)
