from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest

from tabwright.llm.decontamination import Decontaminator
from tabwright.sources.workspace import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_corpus,
    documents,
    make_random_text,
    collect_results,
)
from tests.support import get_physical_plan

RESULT_COLUMNS = ("n_words", "n_hit", "hit_spans", "hit_items")


def tokenize(text):
    return tuple(
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", brute_force.folded(text))
    )


def expected_findings(rows, items):
    items = [(item_id, words) for item_id, text in items if (words := tokenize(text))]
    expected = Counter()
    for doc_id, text in rows:
        words, matched_ids = tokenize(text), set()
        is_hit = [False] * len(words)
        for item_id, item_words in items:
            width = min(10, len(item_words))
            for start, ngram in enumerate(brute_force.windows(words, width)):
                if ngram in brute_force.windows(item_words, width):
                    is_hit[start : start + width] = [True] * width
                    matched_ids.add(item_id)
        hit_items = tuple(sorted(map(str, matched_ids - {None})))
        expected[
            doc_id,
            text,
            len(words),
            sum(is_hit),
            brute_force.marks_to_spans(is_hit),
            hit_items,
        ] += 1
    return expected


def make_decontaminator(spark, items, **options):
    return Decontaminator(
        create_local_dataframe(spark, items, "item_id long, text string"), **options
    )


def check_edge_case_rows(spark, **options):
    question = make_random_text(Random(8), 25)
    other_question = make_random_text(Random(9), 12)
    items = [
        (9, question),
        (10, question[30:]),
        (10, other_question),
        (None, "la la la"),
    ]
    items += [(3, "Two-words?"), (4, None), (5, "?!")]
    contaminated_texts = [
        f"So: {question.title()}!",
        question.replace(" ", ",\n") * 2,
        question[:35],
        f"{other_question} {question}",
    ]
    rows = make_edge_case_corpus(3, n_copies=2) + [
        (None, text) for text in contaminated_texts * 2
    ]
    result_df = make_decontaminator(spark, items + items[:1], **options).find(
        documents(spark, rows, "n_hit", "items", "key")
    )
    assert collect_results(result_df, *RESULT_COLUMNS) == expected_findings(rows, items)
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)


def test_edge_case_rows(spark):
    check_edge_case_rows(spark)


def test_benchmark_over_broadcast_limit_is_processed_in_chunks(spark, as_if_huge):
    check_edge_case_rows(spark, max_broadcast_hashes=10)


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_tables(spark, rows, items):
    assert collect_results(
        make_decontaminator(spark, items).find(documents(spark, rows)), *RESULT_COLUMNS
    ) == expected_findings(rows, items)


def test_removes_contaminated_spans_or_documents(spark):
    clean_rows = [(2, "what is this"), (3, None), (4, "É a")]
    docs_df = documents(
        spark, [(1, "-- Q: What is\nTHAT? Fine, what is that"), *clean_rows]
    )
    decontaminator = make_decontaminator(spark, [(1, "what is that"), (2, "é a")])
    assert collect_results(decontaminator.remove_spans(docs_df)) == Counter(
        [(1, "-- Q: Fine, "), *clean_rows]
    )
    assert collect_results(decontaminator.drop_documents(docs_df)) == Counter(
        clean_rows
    )
