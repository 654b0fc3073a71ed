"""Tests for clusters of lines that share a passage. All lines and their corruptions are synthetic."""

from __future__ import annotations

from random import Random

from pyspark.sql import functions as F

from tabwright.llm import line_dedup
from tabwright.llm.line_crowds import find_edges_within_clusters
from tabwright.llm.line_distance import within_edit_distance
from tabwright.llm.scratch import ScratchStorage
from tabwright.sources.workspace import create_local_dataframe
from tests.llm import brute_force
from tests.llm.test_line_dedup import check
from tests.support import get_physical_plan


def words(rng, n_words, alphabet="abcdefghijklmnopé日"):
    return " ".join("".join(rng.choices(alphabet, k=4)) for _ in range(n_words))


def apply_char_edits(rng, line, n_edits):
    chars = list(line)
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(chars) + 1), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        chars[pos : pos + n_deleted] = rng.choices("abxyũ𠀀", k=n_inserted)
    return "".join(chars)


def test_shared_passage_does_not_generate_quadratic_candidate_pairs(spark, monkeypatch):
    rng = Random(1)
    candidate_counts = []
    original_candidate_pairs = line_dedup.candidate_pairs

    def candidate_pairs_spy(scratch, lines_df):
        pairs_df = original_candidate_pairs(scratch, lines_df)
        candidate_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(line_dedup, "candidate_pairs", candidate_pairs_spy)
    lines = [
        f"{words(rng, 2 + n // 5)} {suffix}"
        for suffix in (words(rng, 30), "over it " * 16)
        for n in range(30)
    ]
    # Each is a near duplicate of a clustered line but shares no 10-word shingle with it.
    near_duplicates = [
        " ".join(word + "z" * (n % 8 == 0) for n, word in enumerate(line.split()))
        for line in lines[29::30]
    ]
    deduplicated = check(spark, list(enumerate(lines + near_duplicates)))
    assert (
        deduplicated[29]
        and deduplicated[59]
        and deduplicated[60] == deduplicated[61] == ""
    )
    assert candidate_counts[0] < len(lines)


def test_variants_are_connected_through_representative_line(spark, monkeypatch):
    rng = Random(2)
    node_counts = []
    original_connected_components = line_dedup.connected_components

    def connected_components_spy(scratch, edges_df):
        components_df = original_connected_components(scratch, edges_df)
        node_counts.append(components_df.count())
        return components_df

    monkeypatch.setattr(line_dedup, "connected_components", connected_components_spy)
    line = words(rng, 24)
    edit_positions = [
        rng.sample([pos for pos in range(25, 94) if line[pos] != " "], 9)
        for _ in range(40)
    ]
    variants = [
        "".join(
            rng.choice("0z") if pos in positions else char
            for pos, char in enumerate(line)
        )
        for positions in edit_positions
    ]
    check(spark, list(enumerate([*variants, line])))
    assert node_counts == [41]


def test_cluster_edges_are_found_exactly_once_in_join_condition(spark):
    rng = Random(3)
    line = words(rng, 8)
    texts = [apply_char_edits(rng, line, rng.randint(0, 5)) for _ in range(150)]
    groups = [0 if node % 3 == 0 else node for node in range(len(texts))]
    rows = [
        (0, node, groups[node], text, len(text), len(text) // 10)
        for node, text in enumerate(texts)
    ]
    expected = [
        sorted([groups[a], groups[b]])
        for a, x in enumerate(texts)
        for b, y in enumerate(texts[:a])
        if groups[a] != groups[b]
        and brute_force.edit_distance(x, y) <= max(len(x), len(y)) // 10
    ]
    with ScratchStorage(spark) as scratch:
        members_df = create_local_dataframe(
            spark,
            rows,
            "crowd long, node long, group long, normal string, length int, allowed int",
        )
        edges_df = find_edges_within_clusters(scratch, members_df)
        assert len(expected) > 100 and sorted(
            map(sorted, edges_df.collect())
        ) == sorted(expected)
        assert "Filter CASE" not in get_physical_plan(edges_df)


def test_within_edit_distance_is_exact_at_threshold(spark):
    rng, rows = Random(4), []
    for n in range(150):
        line = words(rng, rng.randint(1, 50), "ab" if n % 3 == 0 else "abcdefghé日")
        pos = rng.randrange(len(line))
        edited_line = apply_char_edits(
            rng,
            line[:pos] + line[pos + rng.choice([0, 0, 5, 40]) :],
            rng.randint(1, 20),
        )
        distance = brute_force.edit_distance(line, edited_line)
        for max_distance in {distance, max(distance - 1, 0)}:
            rows += [
                (a, b, max_distance, distance <= max_distance)
                for a, b in [(line, edited_line), (edited_line, line)]
            ]
    pairs_df = create_local_dataframe(
        spark, rows, "a string, b string, allowed int, is_close boolean"
    )
    is_within_distance = within_edit_distance(F.col("a"), F.col("b"), F.col("allowed"))
    assert (
        pairs_df.filter(~is_within_distance.eqNullSafe(F.col("is_close"))).collect()
        == []
    )
