"""Tests for the built-in queries and the pipeline, run against the sample tables."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pytest
import tiktoken
from tabwright.llm import queries, queries_sql
from tabwright.llm.bpe import SPLIT_PATTERN
from tabwright.sources.tables import table_path
from tests.llm import brute_force
from tests.support import assert_same_rows, read_frame, run_sql

SQL_QUERY_NAMES = [name for name in vars(queries_sql) if name[0].isupper()]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def join_documents(result_df, data_dir):
    docs = read_frame(data_dir, "documents")
    merged = result_df.toPandas().merge(docs, on="doc_id", validate="one_to_one")
    assert len(merged) == len(docs)
    return merged


@pytest.fixture(scope="module")
def planted_dir(small_dir, tmp_path_factory):
    """Copy the smallest sample tables, injecting null texts and near-duplicate embeddings."""
    output_dir = tmp_path_factory.mktemp("planted")
    docs = read_frame(small_dir, "documents")
    vectors = read_frame(small_dir, "embeddings")
    near_duplicates = np.stack(vectors.embedding[:60])
    near_duplicates = near_duplicates * np.random.default_rng(0).normal(
        1, 0.38, near_duplicates.shape
    ).astype(np.float32)
    tables = {
        "documents": docs.assign(text=docs.text.where(docs.doc_id % 50 != 7)),
        "embeddings": pd.concat(
            [
                vectors,
                vectors[:60].assign(
                    vec_id=range(-60, 0), embedding=list(near_duplicates)
                ),
            ]
        ),
        "benchmark": read_frame(small_dir, "benchmark"),
    }
    for name, table in tables.items():
        table.to_parquet(table_path(output_dir, name), index=False)
    return str(output_dir)


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(spark, planted_dir, name):
    query = getattr(queries, name.lower())
    sql = getattr(queries_sql, name)
    assert_same_rows(query(spark, planted_dir), run_sql(sql, planted_dir))


def test_pii_counts_and_digests_match_brute_force(spark, medium_dir):
    for row in join_documents(
        queries.personal_data_spans(spark, medium_dir), medium_dir
    ).itertuples():
        spans = brute_force.strict_spans(row.text)
        counts, span_strings = Counter(kind for kind, _, _ in spans), [
            ":".join(map(str, span)) for span in spans
        ]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            counts[k] for k in ("email", "ip", "card", "phone")
        ]
        assert row.base_sha256 == sha256(",".join(span_strings)) and set(
            span_strings
        ) <= set(row.spans.split(","))


def test_bpe_matches_tiktoken_and_round_trips(spark, small_dir):
    ranks = queries.load_default_ranks()
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for row in join_documents(
        queries.bpe_round_trip(spark, small_dir), small_dir
    ).itertuples():
        token_ids = reference_encoding.encode_ordinary(row.text)
        assert (row.n_tokens, row.ids_sha256) == (
            len(token_ids),
            sha256(" ".join(map(str, token_ids))),
        )
        assert row.decoded_sha256 == sha256(row.text)


def test_fuzzy_line_dedup_leaves_no_duplicates(spark, small_dir):
    result = join_documents(queries.fuzzy_line_dedup(spark, small_dir), small_dir)
    retained_lines = [
        line for text in result.kept_text for line in text.split("\n") if line
    ]
    assert (
        len(set(retained_lines))
        == len(retained_lines)
        == (result.n_lines - result.n_removed).sum()
    )
    assert len(retained_lines) > 0.95 * len(
        {line for text in result.text for line in text.split("\n")}
    )


@pytest.mark.parametrize(
    ("query", "table", "label", "prediction", "accuracy"),
    [
        (queries.quality_scores, "labels", "quality", "predicted", 0.97),
        (queries.document_languages, "documents", "lang", "lang_pred", 0.99),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path, query, table, label, prediction, accuracy
):
    labels = read_frame(medium_dir, table)
    predictions = query(spark, medium_dir).toPandas()
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
    )
    holdout = labels[is_held_out].merge(predictions)
    assert holdout.held_out.all() and predictions.score.between(0, 1).all()
    assert (holdout[label] == holdout[prediction]).mean() >= accuracy

    read_frame(medium_dir, "documents").to_parquet(table_path(tmp_path, "documents"))
    labels.assign(
        **{label: labels[label].mask(is_held_out, labels[label].min())}
    ).to_parquet(table_path(tmp_path, table))
    assert_same_rows(query(spark, str(tmp_path)), predictions)
