"""Predefined ``(spark, data_dir)`` queries that apply each operator to a full table and return per-row results.

They read ``documents``, ``embeddings``, ``benchmark`` and ``labels`` from ``<data_dir>/<table>.parquet``. Large
values, such as texts and token lists, are returned as SHA-256 digests so that runs are cheap to compare.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm import bpe
from tabwright.llm.decontamination import Decontaminator
from tabwright.llm.embedding_dedup import cluster_embeddings
from tabwright.llm.frames import text_or_empty
from tabwright.llm.jaccard_join import cluster_by_jaccard
from tabwright.llm.language import fit_language_model
from tabwright.llm.line_dedup import remove_repeated_lines
from tabwright.llm.phrase_dedup import remove_repeated_phrases
from tabwright.llm.pii.detection import fit_pii_detector
from tabwright.llm.pii.spans import PII_KINDS
from tabwright.llm.quality import fit_quality_model, sample_labelled_examples
from tabwright.llm.suffix_dedup import remove_repeated_bytes
from tabwright.sources.tables import read_with_inferred_schema

RANKS_FILE = "byte_bpe_50k.tiktoken"


def load_default_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the 50k byte-level BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.read_ranks(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANKS_FILE
    )


def _read_documents(spark: SparkSession, data_dir: str, *further: str) -> DataFrame:
    return read_with_inferred_schema(spark, data_dir, "documents").select(
        "doc_id", "text", *further
    )


def _is_held_out() -> Column:
    """Return a predicate for the one third of documents held out from classifier training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def _count_parts(text_col: str, separator: str) -> Column:
    """Count the parts of a text split on a single-byte separator, returning 0 for null or empty text."""
    text = text_or_empty(text_col)
    n_separators = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(separator))
    )
    return F.when(text == "", 0).otherwise(n_separators + 1).cast("long")


def _listed(spans_col: str) -> Column:
    return F.array_join(
        F.transform(
            spans_col, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        ),
        ",",
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of same-label embeddings at cosine similarity >= 0.93 and flag one to keep in each."""
    clusters = cluster_embeddings(
        read_with_inferred_schema(spark, data_dir, "embeddings"), threshold=0.93
    )
    return clusters.select("vec_id", "n_links", "component_id", "kept")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarize the matching benchmark items."""
    matches = Decontaminator(
        read_with_inferred_schema(spark, data_dir, "benchmark")
    ).find(_read_documents(spark, data_dir))
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strict match counts and digest, and all of its PII spans as ``kind:start:end``."""
    detections = fit_pii_detector().find(_read_documents(spark, data_dir))
    counts = [
        F.expr(
            f"BIGINT(size(filter(strict_spans, s -> s.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in PII_KINDS
    ]
    strict_digest = F.sha2(_listed("strict_spans"), 256).alias("base_sha256")
    return detections.select(
        "doc_id", *counts, strict_digest, _listed("pii_spans").alias("spans")
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and return the remaining text with original and removed line counts."""
    return remove_repeated_lines(_read_documents(spark, data_dir)).select(
        "doc_id",
        _count_parts("text", "\n").alias("n_lines"),
        F.size("removed_lines").cast("long").alias("n_removed"),
        "kept_text",
    )


def repeated_byte_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents and return counts and a digest of the remaining bytes."""
    return remove_repeated_bytes(_read_documents(spark, data_dir), window=50).select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on labelled documents outside the holdout set."""
    docs = _read_documents(spark, data_dir)
    train_labels = read_with_inferred_schema(spark, data_dir, "labels").filter(
        ~_is_held_out()
    )
    scored = fit_quality_model(sample_labelled_examples(docs, train_labels)).transform(
        docs
    )
    score = F.col("quality_score")
    predicted = (score >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score"), predicted
    )


def shingle_jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents at Jaccard similarity >= 0.9 on 3-word shingles."""
    clusters = cluster_by_jaccard(
        _read_documents(spark, data_dir), shingle_width=3, threshold=0.9
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    return bpe.round_trip(
        _read_documents(spark, data_dir), load_default_ranks()
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_phrase_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word phrases found in earlier documents and return counts and a digest of the remaining text."""
    return remove_repeated_phrases(_read_documents(spark, data_dir), window=50).select(
        "doc_id",
        (_count_parts("kept_text", " ") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag rejections, using a model trained outside the holdout set."""
    docs = _read_documents(spark, data_dir, "lang")
    return (
        fit_language_model(docs.filter(~_is_held_out()))
        .transform(docs.drop("lang"))
        .select(
            "doc_id",
            _is_held_out().alias("held_out"),
            "lang_pred",
            F.col("lang_score").alias("score"),
            F.col("lang_rejected").alias("rejected"),
        )
    )
