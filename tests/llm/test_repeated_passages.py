"""Tests for suffix arrays and for byte-level and phrase-level deduplication."""

from __future__ import annotations

from collections import Counter
from functools import partial
from itertools import compress
from operator import not_
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.llm import suffix_dedup
from tabwright.llm.arrays import lengths_to_offsets
from tabwright.llm.census import HashAggregator
from tabwright.llm.phrase_dedup import find_repeated_phrases, remove_repeated_phrases
from tabwright.llm.recurrence import find_anchors
from tabwright.llm.suffix_array import build_suffix_arrays
from tabwright.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_corpus,
    documents,
    make_random_text,
    collect_results,
)
from tests.support import get_shuffle_schemas, collect_tuples

REPETITIVE_TEXTS = st.lists(
    st.lists(st.sampled_from(b"\0ab\xff"), max_size=60).map(bytes),
    min_size=1,
    max_size=5,
)


def flatten_texts(texts):
    return np.frombuffer(b"".join(texts), np.uint8), lengths_to_offsets(
        [len(text) for text in texts]
    )


@given(REPETITIVE_TEXTS | st.lists(st.binary(), min_size=1, max_size=3))
@settings(deadline=None)
def test_suffix_arrays_sort_suffixes_per_text(texts):
    data, offsets = flatten_texts(texts)
    expected = [
        offset + i
        for text, offset in zip(texts, offsets)
        for i in sorted(range(len(text)), key=lambda i: text[i:])
    ]
    assert build_suffix_arrays(data, offsets).tolist() == expected


@given(REPETITIVE_TEXTS, st.integers(1, 9))
@settings(deadline=None)
def test_each_window_has_one_anchor_determined_by_content(texts, width):
    anchor_by_window, window_positions = {}, []
    for anchor, row, first_start, n_windows in zip(
        *find_anchors(*flatten_texts(texts), width)
    ):
        for start in range(first_start, first_start + n_windows):
            window_positions.append((row, start))
            assert (
                anchor_by_window.setdefault(texts[row][start : start + width], anchor)
                == anchor
            )
    assert window_positions == [
        (row, start)
        for row, text in enumerate(texts)
        for start in range(len(text) - width + 1)
    ]


def expected_removals(rows, split_units, join_units, width):
    docs = [(doc_id, split_units(text)) for doc_id, text in rows]
    return Counter(
        (
            *row,
            brute_force.marks_to_spans(mask),
            sum(mask),
            join_units(compress(units, map(not_, mask))),
        )
        for row, (_, units), mask in zip(
            rows, docs, brute_force.mark_repeated_units(docs, width)
        )
    )


def check_bytes(spark, rows, width):
    result_df = remove_repeated_bytes(documents(spark, rows, "n_removed"), window=width)
    expected = expected_removals(rows, lambda text: (text or "").encode(), bytes, width)
    assert (
        collect_results(result_df, "removed_spans", "n_removed", "kept_bytes")
        == expected
    )
    return result_df


def check_phrases(spark, rows, width):
    result_df = remove_repeated_phrases(
        documents(spark, rows, "kept_text"), window=width
    )
    expected = expected_removals(rows, brute_force.words_of, " ".join, width)
    assert (
        collect_results(result_df, "removed_spans", "n_removed", "kept_text")
        == expected
    )


@pytest.mark.parametrize("check", [check_bytes, check_phrases])
class TestRemoval:
    def test_handles_edge_case_rows(self, spark, check):
        check(spark, make_edge_case_corpus(1), 50)

    def test_handles_many_batches_and_split_skewed_groups(
        self, spark, as_if_huge, check
    ):
        check(spark, make_edge_case_corpus(2), 11)

    @pytest.mark.parametrize(
        "rows", [[], [(1, None), (2, ""), (3, "short"), (4, "short")]]
    )
    def test_handles_empty_table_and_texts_shorter_than_window(
        self, spark, check, rows
    ):
        check(spark, rows, 50)


def test_documents_are_not_shuffled_even_with_nulls_and_duplicates(spark, shuffles):
    result_df = check_bytes(
        spark, [*make_edge_case_corpus(3), (None, None), (None, None), (7, None)], 50
    )
    # Documents are string columns, whereas the passages extracted from them are binary.
    assert shuffles and not [
        schema
        for schema in shuffles + get_shuffle_schemas(result_df)
        if "string" in schema.values()
    ]


def test_anchor_shuffle_omits_ids_and_lowest_id_retains_passage(spark, shuffles):
    rng = Random(4)
    cross_id_passage = make_random_text(rng, 40)
    same_id_passage = make_random_text(rng, 40)
    rows = [
        (doc_id, f"{make_random_text(rng, 400)} {cross_id_passage}")
        for doc_id in (None, 2**62, 2**32, 0, 0, -(2**62))
    ]
    rows += [(9, f"{make_random_text(rng, 400)} {same_id_passage}") for _ in range(8)]
    check_bytes(spark, rows, 50)
    assert (
        "array<bigint>"
        not in next(schema for schema in shuffles if "hashes" in schema).values()
    )


def test_page_number_overflow_misses_no_duplicates(spark, monkeypatch):
    class PassagesWithPageOverflow(suffix_dedup._PassagesByAnchor):
        def pages(self, batch, rows, starts):
            return super().pages(batch, rows, starts) * 2**14

    monkeypatch.setattr(
        suffix_dedup._PassagesByAnchor,
        "run",
        staticmethod(partial(HashAggregator.run, PassagesWithPageOverflow(50))),
    )
    check_bytes(spark, make_edge_case_corpus(5), 50)


def test_splits_passage_into_phrases_where_duplicate_ends(spark):
    words = make_random_text(Random(0), 12).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[1:9])),
        (3, " ".join(words[1:6])),
        (4, "all new words in here"),
    ]
    phrases_df = find_repeated_phrases(documents(spark, rows), window=4)
    assert collect_tuples(phrases_df, "n_repeats") == [
        (" ".join(words[3:9]), 1, 1),
        (" ".join(words[1:6]), 1, 2),
    ]
