from __future__ import annotations

import sys
from collections import Counter

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.llm.bpe import (
    SPLIT_PATTERN,
    BpeTokenizer,
    decode_ids,
    encode_texts,
    round_trip,
)
from tabwright.llm.queries import load_default_ranks
from tabwright.sources.workspace import create_local_dataframe
from tests.llm.corpora import make_edge_case_corpus, documents, collect_results
from tests.support import get_physical_plan, collect_tuples

TWO_LETTER_TEXTS = st.text("ab", max_size=40).map(str.encode)


@pytest.fixture(scope="module")
def codec():
    return BpeTokenizer(load_default_ranks())


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={}
    )


def reference_bpe(data, ranks):
    tokens = [bytes([byte]) for byte in data]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(tokens, tokens[1:]))
        if a + b in ranks
    ]:
        _, i = min(pairs)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tuple(tokens)


@given(
    st.lists(st.text("ab", min_size=2, max_size=5).map(str.encode), unique=True),
    TWO_LETTER_TEXTS,
    TWO_LETTER_TEXTS,
)
@settings(deadline=None, max_examples=300)
def test_join_matches_encoding_of_concatenated_text_for_any_ranks(merges, left, right):
    codec = BpeTokenizer(
        {
            token: rank
            for rank, token in enumerate(
                [bytes([byte]) for byte in range(256)] + merges
            )
        }
    )
    assert codec.join(codec.reduce(left), codec.reduce(right)) == reference_bpe(
        left + right, codec.ranks
    )


@given(st.text() | st.text(" \n\t\x1c\x85\xa0's1tle."))
@settings(deadline=None)
def test_encoding_matches_tiktoken_and_round_trips(codec, library, text):
    assert codec.encode(text).tolist() == library.encode_ordinary(text)
    assert codec.decode(codec.encode(text)) == text.encode()


def test_unicode_splitting_matches_tiktoken(codec, library):
    characters = (
        chr(code_point)
        for code_point in range(sys.maxunicode // 4)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    text = "".join(f"{char}'s" for char in characters)
    assert np.array_equal(codec.encode(text), library.encode_ordinary(text))


@pytest.mark.parametrize("unit", ["a", " ", "=-", "it's 12,\n\n  we'll", "語"])
def test_long_repetitive_texts_match_tiktoken(codec, library, unit):
    text = "b" + unit * (9001 if len(unit) < 3 else 20_001)
    assert np.array_equal(codec.encode(text), library.encode_ordinary(text))


def test_edge_case_rows_round_trip_without_shuffle(spark, codec, library):
    rows = [*make_edge_case_corpus(1), (7, "<|endoftext|>")]
    docs_df = documents(spark, rows, "token_ids", "DECODED")
    expected = Counter(
        (i, text, tuple(library.encode_ordinary(text or "")), (text or "").encode())
        for i, text in rows
    )
    for result_df in (
        round_trip(docs_df, codec.ranks),
        decode_ids(encode_texts(docs_df, codec.ranks), codec.ranks),
    ):
        assert collect_results(result_df, "token_ids", "decoded") == expected
        assert "Exchange" not in get_physical_plan(result_df)
    assert round_trip(docs_df.limit(0), codec.ranks).collect() == []


def test_unknown_ids_decode_to_null(spark, codec):
    df = create_local_dataframe(
        spark,
        enumerate([None, [], [64], [64, None], [-1], [10**6]]),
        "n int, token_ids array<int>",
    )
    assert [row[-1] for row in collect_tuples(decode_ids(df, codec.ranks), "n")] == [
        b"",
        b"",
        b"a",
        None,
        None,
        None,
    ]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        BpeTokenizer({b"a": 0})
