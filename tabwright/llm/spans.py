"""Word or byte spans within documents, with a zero-based ``start`` and an exclusive ``end``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.llm.frames import DOCUMENT_KEY


def merge_spans(spans: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge overlapping or adjacent spans into one row per document, with sorted ``spans`` and their total ``size``.

    ``extra_aggs`` are applied within each merged span and then reapplied to those results per document.
    """
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_ids = spans.withColumn("opens", F.col("start") > prev_max_end).withColumn(
        "run", F.count_if("opens").over(doc_window)
    )
    span = F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
        "span"
    )
    merged = with_run_ids.groupBy(*DOCUMENT_KEY, "run").agg(span, *extra_aggs)
    size = F.sum(F.col("span.end") - F.col("span.start")).alias("size")
    return merged.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list("span")).alias("spans"), size, *extra_aggs
    )


def map_span_complement(
    spans: Column, length: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of ``func(position, size)`` for gaps before, between and after ``spans`` (1-based positions)."""
    spans = F.coalesce(spans, F.array())
    gap_starts = F.array_prepend(spans["end"], 0)
    gap_ends = F.array_append(spans["start"], length)
    return F.zip_with(
        gap_starts, gap_ends, lambda start, end: func(start + 1, end - start)
    )
