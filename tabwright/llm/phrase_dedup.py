"""Cross-document phrase deduplication using Aho-Corasick automata.

1. Use anchors (see ``recurrence``) to select candidate pages, the only ones that can contain a repeated window.
2. Hash full windows to verify repeats and locate their first occurrences. Split each first occurrence at every
   repeat boundary to get the phrases, so that every repeat is a sequence of complete phrases.
3. Partition the phrases into shards and compile each shard into an automaton.
4. Scan each page with the automata that can match it. Only these exact matches are removed from the text.

Routing pages to their shards, instead of broadcasting all shards, keeps the work linear in the corpus size.
"""

from __future__ import annotations

from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.llm.arrays import (
    changes,
    flatten_values,
    get_list_offsets,
    offsets_to_run_ids,
    ranges,
    find_run_offsets,
    split_words,
    to_list_array,
    compute_window_hashes,
)
from tabwright.llm.census import HashLookup, get_batch_bytes, count_batches
from tabwright.llm.frames import (
    DOCUMENT_KEY,
    WHITE_SPACE,
    build_document_key,
    select_keyed_texts,
    prevent_inlining,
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
from tabwright.operators.tasks import to_numpy
from tabwright.sources.workspace import checkpoint

_FAN_OUT = 32
_FIRST_ASTRAL_CODE_POINT = 0x10000
_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "version": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)


class _CandidatePageFinder(FirstOccurrenceIndex):
    """Finds pages with a shared anchor, returning their text and the runs of windows that have such an anchor."""

    result_schema = "doc_id long, version long, page long, offset long, text string, starts array<long>, counts array<long>"

    def __init__(self, window: int):
        self.window = window

    def observe(self, batch: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(batch["text"])
        hashes, rows, _, _ = find_anchors(words.hashes(), words.bounds, self.window)
        return hashes, self.sightings(batch, rows, np.zeros_like(rows))

    def conclude(self, batch: pa.Table, lookup: HashLookup) -> pa.Table:
        words = split_words(batch["text"])
        anchors = find_anchors(words.hashes(), words.bounds, self.window)
        shared_indices, _ = lookup(anchors.hashes)
        _, rows, starts, counts = (values[shared_indices] for values in anchors)
        rows, windows = rows.repeat(counts), ranges(starts, counts)
        run_starts, counts = merge_adjacent_runs(
            windows, np.ones_like(windows), rows, windows // PAGE_SIZE
        )
        rows, starts = rows[run_starts], windows[run_starts]

        page_bounds = find_run_offsets(changes(rows, starts // PAGE_SIZE))
        rows, offsets = (
            rows[page_bounds[:-1]],
            starts[page_bounds[:-1]] // PAGE_SIZE * PAGE_SIZE,
        )
        sizes = np.minimum(
            np.diff(words.bounds)[rows] - offsets, PAGE_SIZE + self.window - 1
        )
        return pa.table(
            {name: batch[name].take(rows) for name in DOCUMENT_KEY}
            | {"page": compute_page_ids(batch, rows, offsets), "offset": offsets}
            | {"text": words.joined(words.bounds[rows] + offsets, sizes)}
            | {
                "starts": to_list_array(starts % PAGE_SIZE, page_bounds),
                "counts": to_list_array(counts, page_bounds),
            }
        )


class _RepeatFinder(FirstOccurrenceIndex):
    """Finds the runs of windows that each page repeats from a ``source`` page in an earlier document."""

    result_schema = "page long, source long, start long, end long"
    hash_type = np.int64

    def __init__(self, window: int):
        self.window = window

    def observe(self, batch: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes, rows, starts = self._windows(batch)
        return hashes, self.sightings(
            batch, rows, to_numpy(batch["page"])[rows] + starts
        )

    def conclude(self, batch: pa.Table, lookup: HashLookup) -> pa.Table:
        hashes, rows, starts = self._windows(batch)
        shared_indices, (first_doc_ids, positions, _) = lookup(hashes)
        is_repeat = to_numpy(batch["doc_id"])[rows[shared_indices]] > first_doc_ids
        rows = rows[shared_indices[is_repeat]]
        starts = starts[shared_indices[is_repeat]]
        positions = positions[is_repeat]
        run_starts, counts = merge_adjacent_runs(
            starts, np.ones_like(starts), rows, positions - starts
        )
        pages = batch["page"].take(rows[run_starts])
        starts = positions[run_starts] % PAGE_SIZE
        return pa.table(
            {
                "page": pages,
                "source": positions[run_starts] - starts,
                "start": starts,
                "end": starts + counts,
            }
        )

    def _windows(self, pages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = split_words(pages["text"])
        counts = flatten_values(pages["counts"])
        rows = offsets_to_run_ids(get_list_offsets(pages["counts"])).repeat(counts)
        starts = ranges(flatten_values(pages["starts"]), counts)
        return (
            compute_window_hashes(words.hashes(), self.window)[
                words.bounds[rows] + starts
            ],
            rows,
            starts,
        )


def _extract_phrases(pages: DataFrame, repeats: DataFrame, window: int) -> DataFrame:
    """Split each source page at repeat boundaries and return the segments covered by at least one repeat."""
    boundaries = repeats.selectExpr(
        "source", "stack(2, start, 1, end, -1) AS (cut, change)"
    )
    window_spec = Window.partitionBy("source").orderBy("cut")
    segments = boundaries.groupBy("source", "cut").agg(F.sum("change").alias("change"))
    segments = segments.withColumns(
        {
            "n_repeats": F.sum("change").over(window_spec),
            "next": F.lead("cut").over(window_spec),
        }
    )
    segment = F.expr(
        f"struct(INT(cut) AS start, INT(next - cut + {window - 1}) AS n_words, n_repeats)"
    )
    segments_by_source = (
        segments.filter("n_repeats > 0")
        .groupBy("source")
        .agg(F.collect_list(segment).alias("parts"))
    )
    sources = segments_by_source.join(pages, F.col("source") == F.col("page"))
    sources = sources.select(
        "source",
        F.col("doc_id").alias("first_doc"),
        "parts",
        prevent_inlining(F.split("text", " ")),
    )
    phrase = F.array_join(F.slice("col", F.col("start") + 1, "n_words"), " ").alias(
        "text"
    )
    segments = sources.select("*", F.inline("parts")).filter(
        "start + n_words <= size(col)"
    )
    return segments.select("source", "first_doc", "n_repeats", phrase)


def _encode_word_codes(codes: np.ndarray) -> str:
    """Encode each word as two characters from disjoint alphabets, keeping matches word-aligned and trie fan-out low."""
    code_points = np.stack(
        [codes % _FAN_OUT + ord("A"), codes // _FAN_OUT + _FIRST_ASTRAL_CODE_POINT],
        axis=1,
    )
    return code_points.astype("<u4").tobytes().decode("utf-32-le")


def _match_shard(phrases: pa.Table, pages: pa.Table) -> pa.Table:
    """Build a shard's automaton and return the spans in ``pages`` that match phrases from earlier documents."""
    words = split_words(
        pa.chunked_array(phrases["text"].chunks + pages["text"].chunks, pa.string())
    )
    encoded_texts = map(_encode_word_codes, np.split(words.codes, words.bounds[1:-1]))
    automaton = ahocorasick.Automaton()
    for first_doc_id, phrase in zip(phrases["first_doc"].to_pylist(), encoded_texts):
        automaton.add_word(phrase, (first_doc_id, len(phrase) // 2))
    automaton.make_automaton()

    matches = []
    for page, text in zip(
        pages.select([*DOCUMENT_KEY, "offset"]).to_pylist(), encoded_texts
    ):
        last_match = {"end": -1}
        for position, (first_doc_id, n_words) in automaton.iter(text):
            if first_doc_id < page["doc_id"]:
                end = page["offset"] + position // 2 + 1
                if end - n_words > last_match["end"]:
                    matches.append(last_match := page | {"start": end})
                last_match.update(
                    start=min(last_match["start"], end - n_words), end=end
                )
    return pa.Table.from_pylist(matches, _MATCH_SCHEMA)


def _find_verified_repeats(
    scratch: ScratchStorage, texts: DataFrame, window: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the candidate pages, their hash-verified repeats and the extracted phrases."""
    pages = _CandidatePageFinder(window).run(scratch, texts, *DOCUMENT_KEY)
    repeats = _RepeatFinder(window).run(scratch, pages, "page")
    return pages, repeats, scratch.store(_extract_phrases(pages, repeats, window))


def _find_phrase_matches(
    scratch: ScratchStorage, pages: DataFrame, repeats: DataFrame, phrases: DataFrame
) -> DataFrame:
    """Cogroup phrase shards with their pages and find matches. Hot shards are salted across tasks to reduce skew."""
    shard = F.pmod(
        F.xxhash64("source"),
        F.lit(count_batches(scratch, phrases, "octet_length(text)")),
    ).alias("shard")
    page_shards = scratch.store(repeats.select("page", shard).distinct())
    n_copies = F.ceil(F.count("*") * 4 * PAGE_SIZE / get_batch_bytes(scratch)).alias(
        "n_copies"
    )
    replica_counts = scratch.store(page_shards.groupBy("shard").agg(n_copies))
    page_shards = page_shards.join(replica_counts, "shard").withColumn(
        "copy", F.pmod(F.xxhash64("page"), "n_copies")
    )
    salted_pages = page_shards.join(pages, "page").select(
        "shard", "copy", *DOCUMENT_KEY, "offset", "text"
    )
    replicas = phrases.select(shard, "first_doc", "text").join(replica_counts, "shard")
    replicas = replicas.selectExpr(
        "shard AS home",
        "explode(sequence(0L, n_copies - 1)) AS copy",
        "first_doc",
        "text",
    )
    cogrouped = replicas.groupBy("home", "copy").cogroup(
        salted_pages.groupBy("shard", "copy")
    )
    return cogrouped.applyInArrow(
        _match_shard, "doc_id long, version long, start int, end int"
    )


def find_repeated_phrases(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, window: int = 50
) -> DataFrame:
    """Return phrases of ``window`` or more words repeated in later documents: ``text``, ``first_doc``, ``n_repeats``."""
    with ScratchStorage(docs.sparkSession) as scratch:
        *_, phrases = _find_verified_repeats(
            scratch, select_keyed_texts(docs, id_col, text_col), window
        )
        return checkpoint(phrases.select("text", "first_doc", "n_repeats"))


def remove_repeated_phrases(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, window: int = 50
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization, always against the original input. Adds
    ``removed_spans`` (maximal word ranges, zero-based and end-exclusive), ``n_removed`` and ``kept_text`` (the
    remaining words joined by single spaces). Existing columns with these names are replaced.

    Nothing is removed from null, empty or short texts, and repeats within a single text are ignored. Rows with the
    same id, including duplicate rows, are not deduplicated against each other, and null ids sort last. Long texts
    are never truncated, and empty input produces empty output.
    """
    with ScratchStorage(docs.sparkSession) as scratch:
        verified = _find_verified_repeats(
            scratch, select_keyed_texts(docs, id_col, text_col), window
        )
        duplicate_spans = checkpoint(
            merge_spans(_find_phrase_matches(scratch, *verified))
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        words = F.array_remove(
            F.split(text_or_empty(text_col), f"[{WHITE_SPACE}]+"), ""
        )
        kept_segments = bind_once(
            words,
            lambda words: map_span_complement(
                result["spans"], F.size(words), partial(F.slice, words)
            ),
        )
        return {
            "removed_spans": F.coalesce(result["spans"], F.array()),
            "n_removed": F.coalesce(result["size"], F.lit(0)),
            "kept_text": F.array_join(F.flatten(kept_segments), " "),
        }

    return left_join_results(
        docs,
        build_document_key(id_col, text_col),
        duplicate_spans,
        build_output_columns,
    )
