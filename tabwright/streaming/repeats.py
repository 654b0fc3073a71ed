"""Streaming deduplication that tolerates heavily skewed keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, however late its duplicates arrive. State holds one entry per key.

    On a stream, ``dropDuplicates`` shuffles every row with the same key to one task. Deduplicating each Arrow batch
    first means that task receives only one row per key from each batch of about 10,000 rows.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)
