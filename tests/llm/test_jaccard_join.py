from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tabwright.llm.arrays import changes, find_run_offsets
from tabwright.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from tabwright.llm.jaccard_signatures import CandidateFilter, SignatureAggregator
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_corpus,
    documents,
    apply_word_edits,
    make_random_text,
    collect_results,
)


def shingles(text, width):
    words = brute_force.words_of(brute_force.folded(text))
    return set(brute_force.windows(words, min(width, len(words)))) if words else set()


def are_similar(a, b, threshold):
    return bool(a) and len(a & b) >= Fraction(str(threshold)) * len(a | b)


def expected_groups(rows, width, threshold):
    shingle_sets = [shingles(text, width) for _, text in rows]
    components = brute_force.components(
        shingle_sets, lambda a, b: are_similar(a, b, threshold)
    )
    component_ids = [
        min((rows[member][0] for member in component), key=brute_force.rank)
        for component in components
    ]
    return Counter(
        (*row, len(shingle_set), component_id)
        for row, shingle_set, component_id in zip(rows, shingle_sets, component_ids)
    )


def check(spark, rows, width, threshold):
    result_df = cluster_by_jaccard(
        documents(spark, rows, "component_id"), shingle_width=width, threshold=threshold
    )
    assert collect_results(result_df, "n_shingles", "component_id") == expected_groups(
        rows, width, threshold
    )


def build_index_lists(texts, width, threshold):
    return aggregate_single_batch(
        SignatureAggregator(width, Fraction(str(threshold))), texts
    )


def aggregate_single_batch(aggregator, texts):
    """Run ``aggregator`` locally on all texts as a single batch and return its output rows."""
    batch = pa.table(
        {"doc_id": range(len(texts)), "digest": [b""] * len(texts), "text": texts}
    )
    hashes, values = aggregator.observe(batch)
    order = hashes.argsort()
    totals = aggregator.combine(
        values[:, order], find_run_offsets(changes(hashes[order]))
    )

    def lookup_totals(query_hashes):
        matched_totals = totals[:, np.searchsorted(np.unique(hashes), query_hashes)]
        return (
            np.flatnonzero(aggregator.matters(matched_totals)),
            matched_totals[:, aggregator.matters(matched_totals)],
        )

    return aggregator.conclude(batch, lookup_totals).to_pylist()


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 0.9, 1.0])
def test_signature_filter_has_no_false_negatives_at_any_text_length(threshold):
    rng = Random(3)
    base_texts = [
        make_random_text(rng, size)
        for size in (2, 4, 7, 8, 15, 17, 31, 33, 62, 66, 130, 250)
    ]
    texts = [
        apply_word_edits(rng, f"{base} end", rng.randint(0, len(base) // 18))
        for base in base_texts
        for _ in range(14)
    ]
    entries = list(
        zip(
            [shingles(text, 1) for text in texts],
            build_index_lists(texts, 1, threshold),
        )
    )
    for (a, entry_a), (b, entry_b) in combinations(entries, 2):
        if are_similar(a, b, threshold):
            assert set(entry_a["probes"]) & set(entry_b["posted"]) or set(
                entry_b["probes"]
            ) & set(entry_a["posted"])


def test_allocation_avoids_posting_lists_of_common_passage():
    rng = Random(4)
    common_passage = make_random_text(rng, 100)
    entries = build_index_lists(
        [f"{common_passage} {make_random_text(rng, 100)}" for _ in range(100)], 5, 0.8
    )
    assert all(entry["posted"] and not entry["probes"] for entry in entries)


@pytest.mark.parametrize(
    "threshold", [Fraction(tenths, 10) for tenths in (3, 5, 8, 9, 10)]
)
def test_candidate_filter_keeps_both_texts_of_pair_at_threshold(threshold):
    for n_shared in range(1, 140):
        words = [f"w{n_shared}-{i}" for i in range(n_shared // threshold)]
        for n_left_only in (0, (len(words) - n_shared) // 2):
            pair = [
                " ".join(words[: n_shared + n_left_only]),
                " ".join(words[n_left_only:]).upper(),
            ]
            assert all(
                entry["may_match"]
                for entry in aggregate_single_batch(CandidateFilter(1, threshold), pair)
            )


def test_only_candidate_texts_are_indexed_or_shuffled(spark, shuffles, monkeypatch):
    indexed_ids = []
    original_run = SignatureAggregator.run

    def run_spy(aggregator, scratch, texts_df, *args, **kwargs):
        indexed_ids.extend(row.doc_id for row in texts_df.collect())
        return original_run(aggregator, scratch, texts_df, *args, **kwargs)

    monkeypatch.setattr(SignatureAggregator, "run", run_spy)
    rng = Random(7)
    text = make_random_text(rng, 80)
    duplicate_text = make_random_text(rng, 80)
    common_passage = make_random_text(rng, 10)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (None, text),
        (3, duplicate_text),
        (4, duplicate_text),
        (4, None),
        (None, ""),
    ]
    check(
        spark,
        rows
        + [
            (10 + i // 2, f"{common_passage} {make_random_text(rng, 80)}")
            for i in range(30)
        ],
        3,
        0.9,
    )
    assert sorted(indexed_ids) == [1, 2]
    assert all("tile" in schema for schema in shuffles if "string" in schema.values())


def test_edge_case_rows_and_threshold_boundary(spark):
    words = make_random_text(Random(5), 13).split()
    pair_at_threshold = [words[:12], words[:11]]
    pair_below_threshold = [words[::-1][:11], words[::-1][:10]]
    boundary_rows = [
        (900 + i, " ".join(text))
        for i, text in enumerate(pair_at_threshold + pair_below_threshold)
    ]
    check(spark, make_edge_case_corpus(1) + boundary_rows, 3, 0.9)


def test_large_sparse_clusters_are_verified_in_tiles(spark, as_if_huge):
    check(spark, make_edge_case_corpus(2, n_copies=70), 5, 0.8)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "")]])
def test_empty_table_and_empty_texts(spark, rows):
    check(spark, rows, 5, 0.8)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = make_random_text(Random(6), 60)
    expected_rows = [(2, text), (4, "another text"), (5, ""), (6, None), (6, None)]
    rows = [
        *expected_rows,
        (2, text),
        (3, text.upper().replace("É", "é")),
        (9, f"{text} more"),
        (None, text),
    ]
    assert collect_results(drop_near_duplicates(documents(spark, rows))) == Counter(
        expected_rows
    )
