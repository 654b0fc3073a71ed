"""Finding and removing benchmark passages in training documents, with built-in functions only.

The hashes of all benchmark windows are broadcast as a set, and every window of every document is looked up in it
where the document lies. Only the hits leave the scan. They are verified against the benchmark's words and merged
into spans.
"""

from __future__ import annotations

import math
import string
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.frames import (
    DOCUMENT_KEY,
    column,
    build_document_key,
    select_keyed_texts,
    prevent_inlining,
    text_or_empty,
    bind_once,
    left_join_results,
    anti_join_results,
)
from tabwright.llm.spans import merge_spans, map_span_complement
from tabwright.operators.lookup import Lookup
from tabwright.sources.workspace import checkpoint

# Everything in ASCII but letters and digits.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def _split_on_separators(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{_SEPARATORS}]+"), "")


def _tokenize(text: Column) -> Column:
    return _split_on_separators(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _windows(rows: DataFrame) -> DataFrame:
    """One row for each run of ``width`` consecutive ``words``, with its ``start`` counted from 0."""
    starts = rows.filter("width BETWEEN 1 AND size(words)").withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("width")))
    )
    return starts.withColumn(
        "window", F.slice("words", F.col("start") + 1, "width")
    ).drop("words")


def _build_benchmark_windows(
    benchmark: DataFrame, item_col: str, text_col: str, window: int
) -> DataFrame:
    items = benchmark.select(
        column(item_col).cast("string").alias("item"),
        prevent_inlining(_tokenize(text_or_empty(text_col))),
    )
    items = items.toDF("item", "words").withColumn(
        "width", F.least(F.size("words"), F.lit(window))
    )
    phrase = F.array_join("window", " ").alias("phrase")
    key = F.xxhash64("window").alias("key")
    return (
        _windows(items)
        .groupBy(phrase, key, "width")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )


def _hits(texts: DataFrame, windows: DataFrame, max_broadcast_hashes: int) -> DataFrame:
    """The document windows whose hash is that of a benchmark window.

    A benchmark with more hashes than may be broadcast is dealt into shares, and the corpus is scanned for one
    share after the other. That is still far cheaper than shuffling a row for every word of the corpus.
    """
    n_hashes, widths = windows.agg(F.count("*"), F.collect_set("width")).first()
    n_shares = max(math.ceil(n_hashes / max_broadcast_hashes), 1)
    words = texts.select(
        *DOCUMENT_KEY, prevent_inlining(_tokenize(F.col("text"))).alias("words")
    )
    scanned = _windows(
        words.withColumn("width", F.explode(F.lit(sorted(widths)).cast("array<int>")))
    )

    def scan(share: int) -> DataFrame:
        hashes = windows.filter(F.pmod("key", F.lit(n_shares)) == share).select("key")
        found = scanned.join(
            F.broadcast(hashes), F.xxhash64("window") == F.col("key"), "left_semi"
        )
        end = F.col("start") + F.col("width")
        phrase = F.array_join("window", " ")
        return checkpoint(
            found.select(
                *DOCUMENT_KEY, "start", end.alias("end"), phrase.alias("phrase")
            )
        )

    return reduce(DataFrame.unionByName, map(scan, range(n_shares)))


def _remove_spans(text: Column, spans: Column) -> Column:
    """``text`` without the words in ``spans``. A word goes together with the separators that follow it."""
    opening = F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    words = F.regexp_extract_all(text, F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)
    kept = bind_once(
        words,
        lambda words: map_span_complement(
            spans, F.size(words), partial(F.slice, words)
        ),
    )
    return F.concat(opening, F.array_join(F.flatten(kept), ""))


class Decontaminator:
    """The windows of a benchmark, ready to be looked for in any number of corpora.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared with A to Z lower-cased. A benchmark
    window is ``window`` consecutive words of an item, or all words of a shorter item. A document's word is hit if
    it lies in an occurrence of one. About ``max_broadcast_hashes`` hashes at most are broadcast at a time.

    A null or empty text has no words, on either side, and an empty benchmark hits nothing. An item with a null id
    hits words but is not listed. Each document row is judged on its own whole text, whatever its id is and however
    often it is repeated.
    """

    def __init__(
        self,
        benchmark: DataFrame,
        item_col: str = "item_id",
        text_col: str = "text",
        *,
        window: int = 10,
        max_broadcast_hashes: int = 4_000_000,
    ):
        self._windows = Lookup(
            _build_benchmark_windows(benchmark, item_col, text_col, window), ["phrase"]
        )
        self._max_broadcast_hashes = max_broadcast_hashes

    def find(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Add or replace ``n_words``, ``n_hit``, ``hit_spans`` and ``hit_items``.

        The spans are the maximal runs of hit words, counted from 0 with exclusive ends. The items are the distinct
        ids of those that occur, as sorted strings.
        """

        def added(found: Column) -> dict[str, Column]:
            return {
                "n_words": F.size(_split_on_separators(text_or_empty(text_col))).cast(
                    "long"
                ),
                "n_hit": F.coalesce(found["size"], F.lit(0)),
                "hit_spans": F.coalesce(found["spans"], F.array()),
                "hit_items": F.coalesce(found["items"], F.array()),
            }

        return left_join_results(
            docs,
            build_document_key(id_col, text_col),
            self._findings(docs, id_col, text_col),
            added,
        )

    def drop_documents(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """The rows without any hit, unchanged."""
        return anti_join_results(
            docs,
            build_document_key(id_col, text_col),
            self._findings(docs, id_col, text_col),
        )

    def remove_spans(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """All rows, with the hit words cut out of their texts. Texts without a hit, null included, stay as is."""

        def added(found: Column) -> dict[str, Column]:
            text = column(text_col)
            return {
                text_col: F.when(found.isNull(), text).otherwise(
                    _remove_spans(text, found["spans"])
                )
            }

        return left_join_results(
            docs,
            build_document_key(id_col, text_col),
            self._findings(docs, id_col, text_col),
            added,
        )

    def _findings(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        items = self._windows.part("true", ["phrase"], "items")
        hits = _hits(
            select_keyed_texts(docs, id_col, text_col),
            self._windows.table,
            self._max_broadcast_hashes,
        )
        distinct_items = F.sort_array(
            F.array_distinct(F.flatten(F.collect_set("items")))
        ).alias("items")
        return merge_spans(
            items.attach(hits).filter("items IS NOT NULL"), distinct_items
        )
