from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import pyarrow.parquet as pq
import pytest
import regex

from tabwright.llm import line_candidates
from tabwright.llm.frames import select_keyed_texts
from tabwright.llm.line_candidates import candidate_pairs
from tabwright.llm.line_dedup import extract_normalised_lines, remove_repeated_lines
from tabwright.llm.scratch import ScratchStorage
from tabwright.sources.workspace import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    apply_word_edits,
    make_random_text,
    collect_results,
)
from tests.support import configured, get_physical_plan, collect_tuples


def normal(line):
    return " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


def expected_lines(rows, similarity):
    occurrences = sorted(
        (brute_force.rank(doc_id), line_no, text, normal(line))
        for doc_id, text in set(rows)
        for line_no, line in enumerate((text or "").split("\n"))
        if normal(line)
    )
    first_seen = {occurrence[-1]: occurrence for occurrence in reversed(occurrences)}
    lines = list(first_seen)

    def are_similar(a, b):
        max_edits = (1 - similarity) * max(len(a), len(b)) + 1e-9
        return (
            abs(len(a) - len(b)) <= max_edits
            and brute_force.edit_distance(a, b) <= max_edits
        )

    canonical = {
        min(first_seen[lines[i]] for i in group)
        for group in brute_force.components(lines, are_similar)
    }
    duplicates = {
        occurrence[:3] for occurrence in occurrences if occurrence not in canonical
    }
    expected = Counter()
    for doc_id, text in rows:
        numbered = list(enumerate((text or "").split("\n")))
        removed = tuple(
            n for n, _ in numbered if (brute_force.rank(doc_id), n, text) in duplicates
        )
        expected[
            doc_id,
            text,
            removed,
            text and "\n".join(line for n, line in numbered if n not in removed),
        ] += 1
    return expected


def make_corpus(seed):
    rng = Random(seed)
    notice = make_random_text(rng, 24)
    footer = make_random_text(rng, 55)
    long_line = make_random_text(rng, 40_000)
    variants = [apply_word_edits(rng, notice, rng.randint(0, 2)) for _ in range(40)]
    variants += [apply_word_edits(rng, footer, 1) for _ in range(6)] + [
        " ".join(reversed(notice.split()))
    ]
    rows = [
        (n + 10, f"{make_random_text(rng, 8)}\n{variant}\n\n---")
        for n, variant in enumerate(variants)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, "Back to top!\r\nbody\nBACK  TO TOP"),
        (4, "back, to top"),
        (5, long_line),
        (6, long_line),
    ]
    return [*rows, rows[0], (None, "body\nits own line")]


def check(spark, rows, similarity=0.9):
    docs_df = documents(spark, rows, "kept_text", "line")
    actual = remove_repeated_lines(docs_df, min_similarity=similarity)
    actual = collect_results(actual, "removed_lines", "kept_text")
    assert actual == expected_lines(rows, similarity)
    return {doc_id: kept_text for doc_id, _, _, kept_text in actual}


def test_handles_edge_case_rows(spark):
    deduplicated = check(spark, make_corpus(1))
    assert [deduplicated[doc_id] for doc_id in (1, 2, 3, 4, None)] == [
        None,
        "",
        "Back to top!\r\nbody",
        "",
        "its own line",
    ]


def test_sliced_buckets_match_brute_force_groups(spark, as_if_huge):
    check(spark, make_corpus(2), similarity=0.95)


def test_deduplicates_long_lines_with_long_insertion_or_distant_edits(spark):
    words = make_random_text(Random(3), 3000).split()
    variants = [
        words,
        words[:900] + words[800:],
        ["new", *words[1:-1], "end"],
        words[1500:] + words[:1500],
    ]
    result_df = remove_repeated_lines(
        documents(spark, enumerate(map(" ".join, variants)))
    )
    assert collect_tuples(result_df.select("doc_id", "removed_lines"), "doc_id") == [
        (0, []),
        (1, [0]),
        (2, [0]),
        (3, []),
    ]


def test_handles_empty_table(spark):
    assert check(spark, []) == {}


def test_typos_in_every_word_match_up_to_similarity_threshold(spark):
    # Synthetic words with injected typos: 10 edits in 100 characters count as a duplicate, but 11 do not.
    line = (
        " ".join("".join(Random(n).choices("abcdefgh", k=9)) for n in range(10)) + "a"
    )
    similar = "".join("x" if pos % 10 == 4 else char for pos, char in enumerate(line))
    dissimilar = "".join(
        "y" if pos % 10 == 2 or pos == 99 else char for pos, char in enumerate(line)
    )
    assert check(spark, list(enumerate([line, similar, dissimilar]))) == {
        0: line,
        1: "",
        2: dissimilar,
    }


@pytest.mark.parametrize("chars_per_edit", [2, 4, 10, 25])
def test_candidates_include_all_pairs_within_max_edit_distance(
    spark, as_if_huge, chars_per_edit
):
    # Synthetic lines, mutated with the maximum number of edits allowed for their length.
    rng = Random(chars_per_edit)
    alphabet = "abcdé日𠀀 "
    node_ids = {}
    expected_pairs = set()
    for length in [*range(1, 130), 200, 333]:
        variants = ["".join(rng.choices(alphabet, k=length))]
        for edit_types in ([(0, 1)], [(1, 0)], [(1, 1)], [(0, 1), (1, 0), (1, 1)]):
            chars = list(variants[0])
            n_edits = length // chars_per_edit
            evenly_spaced = range(
                rng.randrange(chars_per_edit), length, chars_per_edit
            )[:n_edits]
            position_sets = [
                evenly_spaced,
                range(n_edits),
                range(length - n_edits, length),
                rng.sample(range(length), n_edits),
            ]
            for pos in sorted(rng.choice(position_sets), reverse=True):
                n_deleted, n_inserted = rng.choice(edit_types)
                chars[pos : pos + n_deleted] = rng.choices(alphabet, k=n_inserted)
            variants.append("".join(chars))
        for a, b in combinations(sorted(set(variants)), 2):
            if brute_force.edit_distance(a, b) <= max(len(a), len(b)) // chars_per_edit:
                expected_pairs.add(
                    frozenset(
                        node_ids.setdefault(line, len(node_ids)) for line in (a, b)
                    )
                )
    rows = [
        (node, node, line, len(line), len(line) // chars_per_edit)
        for line, node in node_ids.items()
    ]
    with ScratchStorage(spark) as scratch:
        lines_df = create_local_dataframe(
            spark, rows, "node long, group long, normal string, length int, allowed int"
        )
        candidates = {
            frozenset([pair.a, pair.b])
            for pair in candidate_pairs(scratch, lines_df).collect()
        }
    assert len(expected_pairs) > 300 and expected_pairs <= candidates


def test_normalisation_avoids_python_udfs_and_shuffles(spark):
    plan = get_physical_plan(
        extract_normalised_lines(
            select_keyed_texts(
                documents(spark, [(1, "a b"), (2, "c")]), "doc_id", "text"
            )
        )
    )
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan


def test_candidate_search_avoids_python_udfs_and_segment_shuffles(spark, monkeypatch):
    plans, original_store = [], ScratchStorage.store
    monkeypatch.setattr(
        ScratchStorage,
        "store",
        lambda scratch, df: plans.append(get_physical_plan(df))
        or original_store(scratch, df),
    )
    remove_repeated_lines(documents(spark, [(1, make_random_text(Random(4), 20))]))
    exchanges = regex.findall(
        r"Exchange hashpartitioning\(tile.*", plan := "\n".join(plans)
    )
    assert len(exchanges) == 2 and not any("key" in exchange for exchange in exchanges)
    assert "Python" not in plan and "Arrow" not in plan


def test_stores_lines_with_zstd_and_preserves_session_codec(spark, monkeypatch):
    codecs = set()
    original_store = ScratchStorage.store
    original_codec = spark.conf.get("spark.sql.parquet.compression.codec")

    def store_and_record_codecs(scratch, df):
        stored_df = original_store(scratch, df)
        for footer in map(pq.read_metadata, stored_df.inputFiles()):
            codecs.update(
                footer.row_group(i).column(0).compression
                for i in range(footer.num_row_groups)
            )
        return stored_df

    monkeypatch.setattr(ScratchStorage, "store", store_and_record_codecs)
    remove_repeated_lines(documents(spark, [(1, "a line")]))
    assert (
        codecs == {"ZSTD"}
        and spark.conf.get("spark.sql.parquet.compression.codec") == original_codec
    )


def test_joins_equal_length_lines_one_slice_per_pass(spark, as_if_huge, monkeypatch):
    # Synthetic lines, each paired with a mutated copy.
    originals = ["".join(Random(n).choices("abcdefgh", k=30)) for n in range(12)]
    texts = [text for line in originals for text in (line, f"x{line[:15]}y{line[17:]}")]
    rows = [(node, node, text, 30, 3) for node, text in enumerate(texts)]
    slices_per_pass = []
    original_hits = line_candidates._hits
    monkeypatch.setattr(line_candidates, "_LEAST_PASS_PIECES", 1)
    monkeypatch.setattr(
        line_candidates,
        "_hits",
        lambda *args: slices_per_pass.append(args[1].first().slices)
        or original_hits(*args),
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "8"}), ScratchStorage(
        spark
    ) as scratch:
        lines_df = create_local_dataframe(
            spark, rows, "node long, group long, normal string, length int, allowed int"
        )
        candidates = {
            (pair.b, pair.a) for pair in candidate_pairs(scratch, lines_df).collect()
        }
    assert slices_per_pass == [[0], [1], [2]]
    assert {(node, node + 1) for node in range(0, 24, 2)} <= candidates


def test_candidate_search_prunes_by_length_band_and_reads_one_byte_per_char(
    spark, monkeypatch
):
    texts = ["aé日𠀀 " * 4, "ab" * 200]
    lines_per_pass = []
    original_hits = line_candidates._hits
    rows = [
        (node, node, text, len(text), len(text) // 10)
        for node, text in enumerate(texts)
    ]
    monkeypatch.setattr(line_candidates, "_LEAST_PASS_PIECES", 1)
    monkeypatch.setattr(line_candidates, "_PASS_SHARE", 0)
    monkeypatch.setattr(
        line_candidates,
        "_hits",
        lambda *args: lines_per_pass.append(args[0].collect()) or original_hits(*args),
    )
    with ScratchStorage(spark) as scratch:
        lines_df = create_local_dataframe(
            spark, rows, "node long, group long, normal string, length int, allowed int"
        )
        candidate_pairs(scratch, lines_df)
    assert [[line.chars for line in lines] for lines in lines_per_pass] == [
        [bytes(c.encode()[-1] for c in text)] for text in texts
    ]


def test_characters_with_same_last_byte_still_count_as_edits(spark):
    # Synthetic lines: the UTF-8 encodings of these letters differ only in their first byte.
    line = "é" * 40
    similar = "é" * 18 + "ũ" * 4 + "é" * 18
    dissimilar = "ĩ" * 5 + "é" * 35
    assert check(spark, list(enumerate([line, similar, dissimilar]))) == {
        0: line,
        1: "",
        2: dissimilar,
    }


def test_tiles_are_balanced_across_partitions(spark):
    tile_ids = line_candidates._assign_balanced_tile_ids(spark, 14, 7)
    tiles_df = create_local_dataframe(
        spark, [(tile_id,) for tile_id in tile_ids], "tile int"
    ).repartition(7, "tile")
    partition_by_tile = dict(
        tiles_df.selectExpr("tile", "spark_partition_id()").collect()
    )
    assert (
        len(partition_by_tile) == 14
        and [partition_by_tile[tile_id] for tile_id in tile_ids] == [*range(7)] * 2
    )


def find_similar_line_pairs(spark, texts):
    rows = [
        (node, node, text, len(text), len(text) // 10)
        for node, text in enumerate(texts)
    ]
    with ScratchStorage(spark) as scratch:
        lines_df = create_local_dataframe(
            spark, rows, "node long, group long, normal string, length int, allowed int"
        )
        return {
            (pair.b, pair.a): pair.n_hits
            for pair in candidate_pairs(scratch, lines_df).collect()
        }


def test_long_shared_passage_counts_as_one_hit(spark):
    # Synthetic lines that differ only in their prefix.
    passage = "".join(Random(5).choices("abcdefghé日", k=600))
    texts = [letter * 20 + passage for letter in "wxyz"]
    assert find_similar_line_pairs(spark, texts) == dict.fromkeys(
        combinations(range(4), 2), 1
    )


def test_repeated_phrase_yields_at_most_one_hit_per_alignment(spark):
    # Synthetic lines. The 242 allowed edits permit shifts of 121 characters either way, giving 31 phrase alignments.
    assert (
        find_similar_line_pairs(
            spark, [letter * 20 + " over it" * 300 for letter in "xy"]
        )[0, 1]
        <= 31
    )


def test_drops_hit_when_next_segment_has_edits_in_two_of_three_parts(spark):
    # A synthetic four-segment line with edits in the second half of every segment except the first.
    line = "".join(Random(6).choices("abcdefgh", k=39))
    dissimilar = "".join(
        "x" if pos in (16, 19, 25, 28, 34, 37) else char
        for pos, char in enumerate(line)
    )
    assert find_similar_line_pairs(spark, [dissimilar, line]) == {}


def test_keeps_hit_when_each_later_segment_has_one_edit(spark):
    # Synthetic four-segment lines, each paired with a copy in which only the first segment is unedited.
    rng, texts = Random(7), []
    for offset in range(9):
        for n_deleted, inserted in [(1, "x"), (1, ""), (0, "x")]:
            chars = list(line := "".join(rng.choices("abcdefghijklmnop", k=39)))
            chars[34:35], chars[25:26] = "", "x"
            chars[12 + offset : 12 + offset + n_deleted] = inserted
            texts += ["".join(chars), line]
    assert {(node, node + 1) for node in range(0, len(texts), 2)} <= set(
        find_similar_line_pairs(spark, texts)
    )


def test_drops_hit_when_next_segment_has_two_adjacent_edits(spark):
    # A synthetic four-segment line with edits at the start of every segment except the first.
    line = "".join(Random(8).choices("abcdefgh", k=39))
    dissimilar = "".join(
        "x" if pos in (12, 13, 21, 22, 30, 31) else char
        for pos, char in enumerate(line)
    )
    assert find_similar_line_pairs(spark, [dissimilar, line]) == {}


def test_bitwise_filter_accepts_chunks_within_one_edit(spark):
    rng, rows = Random(9), []
    for width in [*range(1, 9)] * 20:
        original = bytes(rng.choices([0, 1, 127, 128, 255], k=width + 1))
        for pos in range(width):
            for n_deleted, n_inserted in [(0, 0), (0, 1), (1, 0), (1, 1)]:
                edited = (
                    original[:pos]
                    + rng.randbytes(n_inserted)
                    + original[pos + n_deleted :]
                )
                rows.append(
                    tuple(
                        int.from_bytes(chunk[:width].rjust(8, b"\0"), signed=True)
                        for chunk in (original, edited)
                    )
                )
    chunks_df = create_local_dataframe(spark, rows, "a long, b long")
    assert chunks_df.filter(line_candidates._within_one_edit("a", "b")).count() == len(
        rows
    )
