"""Exact substring deduplication: use suffix arrays to remove byte strings that occur in an earlier document.

A single suffix array cannot cover a large corpus, so the text is sharded such that identical windows are
co-located:

1. Each window is routed to one page containing its anchor (see ``recurrence``). Consecutive windows with the
   same route form a passage. Windows whose anchor occurs in no other document are skipped.
2. Identical passages are deduplicated, and the passages of each route form a shard.
3. Identical windows are adjacent in a shard's suffix array. Those outside the first document are marked as duplicates.
4. If a route is too large for one shard, its passages are rerouted using each window's own hash as its anchor.
   Every window of such a route occurs on its first page, so the route can be split arbitrarily as long as that
   page's passages are replicated to every shard.
"""

from __future__ import annotations

from abc import abstractmethod
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.arrays import (
    changes,
    flatten_bytes,
    offsets_to_run_ids,
    ranges,
    find_run_offsets,
)
from tabwright.llm.census import (
    HashLookup,
    BatchPartitioner,
    get_batch_bytes,
    count_batches,
    checkpoint_partitioned,
)
from tabwright.llm.frames import (
    DOCUMENT_KEY,
    digest,
    build_document_key,
    make_temp_column_name,
    select_keyed_texts,
    text_or_empty,
    bind_once,
    left_join_results,
)
from tabwright.llm.recurrence import (
    PAGE_SIZE,
    FirstOccurrenceIndex,
    find_anchors,
    compute_page_ids,
    merge_adjacent_runs,
)
from tabwright.llm.scratch import ScratchStorage
from tabwright.llm.spans import merge_spans, map_span_complement
from tabwright.llm.suffix_array import build_suffix_arrays
from tabwright.operators.reshape import aggregate
from tabwright.operators.tasks import to_numpy
from tabwright.sources.workspace import checkpoint

_MAX_PASSAGE_LENGTH = 2 * PAGE_SIZE
_SHARDS_PER_BATCH = 32
_COMPARISON_BATCH_SIZE = 1 << 16


class _Passages(FirstOccurrenceIndex):
    """Extracts candidate passages from each text. Subclasses define the page ids used to route them."""

    result_schema = "doc_id long, version long, offset int, route long, text binary"

    def __init__(self, window: int, part: int | None = None):
        self.window, self.part = window, part

    @abstractmethod
    def pages(
        self, batch: pa.Table, rows: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return the id of the page on which each window starts."""

    @abstractmethod
    def routes(self, source_ids: np.ndarray, pages: np.ndarray) -> np.ndarray:
        """Return each anchor's routing key, given the document or batch and the page where it first occurs."""

    def observe(self, batch: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes, rows, starts, _ = find_anchors(
            *flatten_bytes(batch["text"]), self.window, self.part
        )
        return hashes, self.sightings(batch, rows, self.pages(batch, rows, starts))

    def conclude(self, batch: pa.Table, lookup: HashLookup) -> pa.Table:
        data, offsets = flatten_bytes(batch["text"])
        anchors = find_anchors(data, offsets, self.window, self.part)
        shared, (source_ids, pages, _) = lookup(anchors.hashes)
        routes = self.routes(source_ids, pages)
        _, rows, starts, counts = (values[shared] for values in anchors)
        first_runs, counts = merge_adjacent_runs(starts, counts, rows, routes)

        n_chunks = -(-counts // _MAX_PASSAGE_LENGTH)
        chunk_offsets = ranges(np.zeros_like(n_chunks), n_chunks) * _MAX_PASSAGE_LENGTH
        first_runs = first_runs.repeat(n_chunks)
        sizes = (
            np.minimum(counts.repeat(n_chunks) - chunk_offsets, _MAX_PASSAGE_LENGTH)
            + self.window
            - 1
        )
        rows, starts = rows[first_runs], starts[first_runs] + chunk_offsets
        passages = [
            data[start : start + size].tobytes()
            for start, size in zip(offsets[rows] + starts, sizes)
        ]
        keys = {name: batch[name].take(rows) for name in DOCUMENT_KEY}
        columns = {
            "offset": starts.astype(np.int32),
            "route": routes[first_runs],
            "text": pa.array(passages, pa.binary()),
        }
        return pa.table(keys | columns)


class _PassagesByAnchor(_Passages):
    """Routes by an anchor's first batch rather than its first document, since any page containing it is a valid route.

    Document ids and page hashes would dominate the shuffle size. The batch id is constant across a batch's output,
    and each batch has few pages. If page numbers overflow, the only effect is that some pages share a route.
    """

    fact_types = {"first_doc": np.int32, "place": np.int16, "recurs": np.int8}

    def pages(
        self, batch: pa.Table, rows: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        return np.cumsum(changes(rows, starts // PAGE_SIZE))

    def abridge(self, stats: np.ndarray, batch_id: int) -> np.ndarray:
        doc_ids, pages, is_shared = stats
        return np.stack([np.full_like(doc_ids, batch_id), pages, is_shared])

    def routes(self, source_ids: np.ndarray, pages: np.ndarray) -> np.ndarray:
        return source_ids * 2**16 + pages


class _PassagesByWindow(_Passages):
    """Uses each window's hash as its anchor and routes it to a page of the first document that contains it."""

    hash_type = np.int64
    density = 4

    def __init__(self, window: int):
        super().__init__(window, part=window)

    def pages(
        self, batch: pa.Table, rows: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        return compute_page_ids(batch, rows, starts)

    def routes(self, source_ids: np.ndarray, pages: np.ndarray) -> np.ndarray:
        return pages


def _find_equal_window_runs(
    data: np.ndarray, suffixes: np.ndarray, window: int
) -> np.ndarray:
    """Return the offsets of runs of sorted ``suffixes`` that share their first ``window`` bytes."""
    windows = np.ndarray(len(data) - window + 1, f"S{window}", data, strides=(1,))
    is_run_start = np.ones(len(suffixes), bool)
    for start in range(1, len(suffixes), _COMPARISON_BATCH_SIZE):
        chunk = windows[suffixes[start - 1 : start + _COMPARISON_BATCH_SIZE]]
        is_run_start[start : start + _COMPARISON_BATCH_SIZE] = chunk[1:] != chunk[:-1]
    return find_run_offsets(is_run_start)


def _find_duplicates_in_shards(passages: pa.Table, window: int) -> pa.Table:
    """Find the spans of each passage that also occur in an earlier document's passage in the same shard."""
    passages = passages.sort_by("shard")
    data, offsets = flatten_bytes(passages["text"])
    suffixes = build_suffix_arrays(
        data, offsets[find_run_offsets(changes(to_numpy(passages["shard"])))]
    )
    passage_ids = offsets_to_run_ids(offsets)
    suffixes = suffixes[suffixes + window <= offsets[1:][passage_ids[suffixes]]]
    runs = _find_equal_window_runs(data, suffixes, window)
    doc_ids = to_numpy(passages["doc_id"])[passage_ids[suffixes]]
    duplicates = np.sort(
        suffixes[
            doc_ids > np.minimum.reduceat(doc_ids, runs[:-1]).repeat(np.diff(runs))
        ]
    )
    first_runs, counts = merge_adjacent_runs(
        duplicates, np.ones_like(duplicates), passage_ids[duplicates]
    )
    rows = passage_ids[duplicates[first_runs]]
    starts = duplicates[first_runs] - offsets[rows]
    keys = {name: passages[name].take(rows) for name in DOCUMENT_KEY}
    return pa.table(keys | {"start": starts, "end": starts + counts + window - 1})


def _find_duplicates_by_route(
    scratch: ScratchStorage, passages: DataFrame, routes: DataFrame, window: int
) -> DataFrame:
    def find_batch_duplicates(batch: pa.Table) -> pa.Table:
        return _find_duplicates_in_shards(batch, window)

    salts_sql = "IF(doc_id = first_doc, sequence(0, n_shards - 1), array(pmod(version, n_shards)))"
    shards = passages.join(routes, "route").withColumn(
        "number", F.explode(F.expr(salts_sql))
    )
    shards = shards.select(
        *DOCUMENT_KEY, "text", F.xxhash64("route", "number").alias("shard")
    )
    n = count_batches(scratch, routes, "size")
    # Sorting costs far more than reading, so give each batch its own task regardless of its size.
    batches = shards.withColumn(
        "batch", F.pmod("shard", F.lit(n)).cast("int")
    ).repartitionById(n, F.col("batch"))
    return batches.groupBy("batch").applyInArrow(
        find_batch_duplicates, "doc_id long, version long, start long, end long"
    )


def _find_duplicate_spans(
    scratch: ScratchStorage,
    texts: DataFrame,
    window: int,
    partitioner: BatchPartitioner | None = None,
    by_whole_windows: bool = False,
) -> DataFrame:
    """Find the spans to remove. Each distinct passage is treated as a document with its lowest document id."""
    extractor = (
        _PassagesByWindow(window) if by_whole_windows else _PassagesByAnchor(window)
    )
    candidates = extractor.run(scratch, texts, *DOCUMENT_KEY, settled=partitioner)
    passages = candidates.groupBy("route", "text").agg(F.min("doc_id").alias("doc_id"))
    passages = scratch.store(passages.withColumn("version", F.xxhash64("text")))
    route_aggs = {
        "size": "sum(length(text))",
        "first_doc": "min(doc_id)",
        "last_doc": "max(doc_id)",
    }
    routes = aggregate(passages, ["route"], route_aggs).filter("first_doc < last_doc")
    n_shards = F.ceil(F.col("size") * _SHARDS_PER_BATCH / get_batch_bytes(scratch))
    routes = scratch.store(routes.withColumn("n_shards", n_shards))

    is_oversized = F.lit(not by_whole_windows) & (F.col("n_shards") > 1)
    duplicates = _find_duplicates_by_route(
        scratch, passages, routes.filter(~is_oversized), window
    )
    if not routes.filter(is_oversized).isEmpty():
        skewed = scratch.store(
            passages.join(routes.filter(is_oversized), "route", "left_semi").drop(
                "route"
            )
        )
        duplicates = duplicates.union(
            scratch.store(
                _find_duplicate_spans(scratch, skewed, window, by_whole_windows=True)
            )
        )

    occurrences = candidates.select(
        *DOCUMENT_KEY,
        "offset",
        digest("text").alias("digest"),
        F.length("text").alias("size"),
    )
    passage_keys = passages.select(digest("text"), *DOCUMENT_KEY).toDF(
        "digest", "first_doc", "passage"
    )
    occurrences = scratch.store(occurrences.join(passage_keys, "digest").drop("digest"))
    copies = occurrences.filter("doc_id > first_doc").withColumns(
        {"start": F.lit(0), "end": F.col("size")}
    )
    duplicates = duplicates.toDF("first_doc", "passage", "start", "end")
    originals = occurrences.filter("doc_id = first_doc").join(
        duplicates, ["first_doc", "passage"]
    )
    doc_offsets = [
        (F.col("offset") + F.col(name)).cast("int").alias(name)
        for name in ("start", "end")
    ]
    return copies.unionByName(originals).select(*DOCUMENT_KEY, *doc_offsets)


def remove_repeated_bytes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, window: int = 50
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``window``-byte substring that also occurs in a document with a lower id.

    Adds ``removed_spans`` (maximal byte ranges, zero-based and end-exclusive), ``n_removed`` and ``kept_bytes``.
    ``kept_bytes`` is binary because a span may split a multi-byte character. Substrings are matched against the
    original input and never cross document boundaries.

    Nothing is removed from null, empty or short texts, or for repetition within a text. Rows with the same id,
    including duplicate rows, are not deduplicated against each other, and null ids sort last. Long texts are never
    truncated, empty input produces empty output, and existing columns with the output names are overwritten.

    The documents are shuffled once, into a checkpoint that all steps and the result read.
    """
    key = build_document_key(id_col, text_col)
    batch_col = make_temp_column_name()
    with ScratchStorage(docs.sparkSession) as scratch:
        partitioner = BatchPartitioner(
            scratch, select_keyed_texts(docs, id_col, text_col), *DOCUMENT_KEY
        )
        docs = checkpoint_partitioned(
            partitioner.send(
                docs.withColumn(batch_col, partitioner.number(*key.values())), batch_col
            )
        )
        texts = select_keyed_texts(
            docs, id_col, text_col, F.col(batch_col).alias("batch")
        )
        duplicate_spans = checkpoint(
            merge_spans(_find_duplicate_spans(scratch, texts, window, partitioner))
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        data = text_or_empty(text_col).cast("binary")
        segments = bind_once(
            data,
            lambda data: map_span_complement(
                result["spans"], F.length(data), partial(F.substring, data)
            ),
        )
        return {
            "removed_spans": F.coalesce(result["spans"], F.array()),
            "n_removed": F.coalesce(result["size"], F.lit(0)),
            "kept_bytes": F.array_join(segments.cast("array<string>"), "").cast(
                "binary"
            ),
        }

    return left_join_results(
        docs,
        {"batch": F.col(batch_col)} | key,
        partitioner.deal(duplicate_spans),
        build_output_columns,
    ).drop(batch_col)
