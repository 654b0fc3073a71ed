"""Corpus-wide hash aggregation, used to find which of a text's hashes occur elsewhere in the corpus.

There are too many hashes to use one row per hash, and nearly all are unique. Texts are therefore partitioned into
batches, and each batch emits its distinct hashes as one array per hash range. Each range's task merges the partial
aggregates and returns only the relevant hashes. A frequent hash costs one entry per batch, however often it occurs.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.arrays import (
    changes,
    flatten_values,
    get_list_offsets,
    offsets_to_run_ids,
    find_run_offsets,
    to_list_array,
)
from tabwright.llm.scratch import ScratchStorage
from tabwright.operators.tasks import to_numpy
from tabwright.session import setting, get_shuffle_partitions
from tabwright.sources.workspace import checkpoint

BATCH_BYTES_KEY = "spark.tabwright.textBatchBytes"

_MAX_BATCHES_PER_TASK = 32
_SQL_TYPES = {np.int8: "byte", np.int16: "short", np.int32: "int", np.int64: "long"}

# Takes hashes and returns the positions of the relevant ones and their corpus-wide aggregates, one row per statistic.
HashLookup = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def get_batch_bytes(scratch: ScratchStorage) -> int:
    """Return the target number of text bytes that a Python task processes at once."""
    return int(scratch.spark.conf.get(BATCH_BYTES_KEY, str(2 << 20)))


def count_batches(scratch: ScratchStorage, df: DataFrame, size_expr: str) -> int:
    """Return the number of batches needed for ``df``, given a SQL expression for each row's size."""
    return math.ceil(
        (df.selectExpr(f"sum({size_expr})").first()[0] or 1) / get_batch_bytes(scratch)
    )


class BatchPartitioner:
    """Assigns each ``key`` of ``texts`` to a batch, and each batch to a partition.

    Co-partitioned DataFrames can be joined without another shuffle if the join keys include the batch. Texts used
    by several steps are therefore partitioned and checkpointed once, and results are shuffled to their partitions.
    """

    def __init__(
        self, scratch: ScratchStorage, texts: DataFrame, *key: str, density: int = 1
    ):
        self.key = key
        self.n = count_batches(scratch, texts, f"octet_length(text) * {density}L + 64")
        self._n_tasks = max(
            min(self.n, get_shuffle_partitions(scratch.spark)),
            math.ceil(self.n / _MAX_BATCHES_PER_TASK),
        )

    def number(self, *key: Column | str) -> Column:
        return F.pmod(F.xxhash64(*key), F.lit(self.n)).cast("int")

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add a ``batch`` column derived from each row's key."""
        return df.withColumn("batch", self.number(*self.key))

    def send(self, df: DataFrame, batch_col: str = "batch") -> DataFrame:
        """Repartition ``df`` by batch id."""
        return df.repartitionById(self._n_tasks, F.col(batch_col))

    def deal(self, df: DataFrame) -> DataFrame:
        return self.send(self.numbered(df))


def checkpoint_partitioned(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and preserve its output partitioning, which an adaptive (AQE) plan would hide."""
    with setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return checkpoint(df)


class HashAggregator(ABC):
    """Base class for per-hash aggregations. Subclasses define the statistics, how they merge, and the result.

    By default a hash is shuffled as its range id plus 32 more bits. The number of ranges grows with the corpus, so
    the collision rate stays around 1 in 10,000. That is fine for a filter; ``hash_type = np.int64`` keeps all bits.
    Aggregators that emit more than one hash every few bytes set ``density`` to shrink their batches by that factor.
    The statistics named in ``facts`` are shuffled as 64-bit integers unless ``fact_types`` gives a narrower type.
    """

    facts: tuple[str, ...]
    result_schema: str
    hash_type: type = np.int32
    fact_types: Mapping[str, type] = {}
    density: int = 1

    @abstractmethod
    def observe(self, batch: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the batch's uniformly distributed 64-bit hashes and one row of integers per statistic."""

    @abstractmethod
    def combine(self, stats: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Reduce each run of observations to one aggregate. Must be commutative and associative."""

    @abstractmethod
    def matters(self, stats: np.ndarray) -> np.ndarray:
        """Return a mask of the corpus-wide aggregates to send back to the batches."""

    @abstractmethod
    def conclude(self, batch: pa.Table, lookup: HashLookup) -> pa.Table:
        """Return the result rows for a batch."""

    def abridge(self, stats: np.ndarray, batch_id: int) -> np.ndarray:
        """Transform a batch's partial aggregates before the shuffle. The default leaves them unchanged."""
        return stats

    def run(
        self,
        scratch: ScratchStorage,
        texts: DataFrame,
        *key: str,
        settled: BatchPartitioner | None = None,
        n_ranges: int | None = None,
    ) -> DataFrame:
        """Aggregate the hashes of each distinct ``key``'s ``text`` and materialize the result.

        The texts are shuffled twice, or not at all if they have a ``batch`` column and are already partitioned by
        ``settled``. ``n_ranges`` defaults to the number of batches and can be lower if batches hold few hashes.
        """
        partitioner = settled or BatchPartitioner(
            scratch, texts, *key, density=self.density
        )
        n = n_ranges or partitioner.n
        partitioned_df = (
            texts if settled else partitioner.numbered(texts).repartition("batch")
        )
        by_batch = partitioned_df.dropDuplicates(["batch", *key]).groupBy("batch")
        array_fields = [
            f"{name} array<{_SQL_TYPES[dtype]}>"
            for name, dtype in self._list_types().items()
        ]
        schema = ", ".join(["batch int", "range long", *array_fields])

        def aggregate_batch(batch: pa.Table) -> pa.Table:
            return self._ask(batch, n)

        def merge_partials(partials: pa.Table) -> pa.Table:
            return self._answer(partials)

        def finalize_batch(batch: pa.Table, totals: pa.Table) -> pa.Table:
            return self.conclude(batch, self._answers(totals, n))

        totals = scratch.store(
            by_batch.applyInArrow(aggregate_batch, schema)
            .groupBy("range")
            .applyInArrow(merge_partials, schema)
        )
        totals = (partitioner.send(totals) if settled else totals).groupBy("batch")
        return scratch.store(
            by_batch.cogroup(totals).applyInArrow(finalize_batch, self.result_schema)
        )

    def _list_types(self) -> dict[str, type]:
        return {"hashes": self.hash_type} | {
            stat: self.fact_types.get(stat, np.int64) for stat in self.facts
        }

    def _shortened(
        self, hashes: np.ndarray, n_ranges: int
    ) -> tuple[np.ndarray, np.ndarray]:
        range_ids = (hashes >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)
        return range_ids.view(np.int64), hashes.astype(self.hash_type)

    def _cells(
        self,
        batch_ids: np.ndarray,
        range_ids: np.ndarray,
        hashes: np.ndarray,
        stats: np.ndarray,
    ) -> pa.Table:
        offsets = find_run_offsets(changes(batch_ids, range_ids))
        typed_columns = zip((hashes, *stats), self._list_types().values(), strict=True)
        list_arrays = [
            to_list_array(values.astype(dtype, copy=False), offsets)
            for values, dtype in typed_columns
        ]
        return pa.table(
            [batch_ids[offsets[:-1]], range_ids[offsets[:-1]], *list_arrays],
            ["batch", "range", "hashes", *self.facts],
        )

    def _entries(
        self, table: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.diff(get_list_offsets(table["hashes"]))
        batch_ids, range_ids = (
            np.repeat(to_numpy(table[name]), sizes) for name in ("batch", "range")
        )
        stats = np.stack(
            [flatten_values(table[stat]) for stat in self.facts], dtype=np.int64
        )
        return batch_ids, range_ids, flatten_values(table["hashes"]), stats

    def _ask(self, batch: pa.Table, n_ranges: int) -> pa.Table:
        hashes, stats = self.observe(batch)
        order = np.argsort(hashes)
        offsets = find_run_offsets(changes(hashes[order]))
        range_ids, truncated_hashes = self._shortened(
            hashes[order[offsets[:-1]]], n_ranges
        )
        batch_id = batch["batch"][0].as_py()
        partials = self.abridge(
            self.combine(stats.take(order, axis=1), offsets), batch_id
        )
        return self._cells(
            np.full(len(range_ids), batch_id, np.int32),
            range_ids,
            truncated_hashes,
            partials,
        )

    def _answer(self, partials: pa.Table) -> pa.Table:
        batch_ids, range_ids, hashes, stats = self._entries(partials)
        order = np.argsort(hashes)
        offsets = find_run_offsets(changes(hashes[order]))
        totals = self.combine(stats.take(order, axis=1), offsets)
        group_ids = np.empty(len(hashes), np.intp)
        group_ids[order] = offsets_to_run_ids(offsets)
        selected = np.flatnonzero(self.matters(totals)[group_ids])
        return self._cells(
            batch_ids[selected],
            range_ids[selected],
            hashes[selected],
            totals.take(group_ids[selected], axis=1),
        )

    def _answers(self, totals: pa.Table, n_ranges: int) -> HashLookup:
        _, selected_range_ids, selected_hashes, stats = self._entries(totals)
        keys, first_indices = np.unique(
            (selected_range_ids << 32) + selected_hashes, return_index=True
        )
        index = pd.Index(keys)

        def lookup(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            range_ids, truncated_hashes = self._shortened(hashes, n_ranges)
            key_indices = index.get_indexer((range_ids << 32) + truncated_hashes)
            positions = np.flatnonzero(key_indices >= 0)
            return positions, stats.take(first_indices[key_indices[positions]], axis=1)

        return lookup
