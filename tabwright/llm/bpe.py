"""Byte-level BPE encoding and decoding by tree reduction.

Encodings form a monoid: ``join(encode(a), encode(b)) == encode(a + b)``. A text is therefore split in half
recursively down to short leaves, and adjacent encodings are joined bottom-up.

The join relies on a known property of BPE (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023): a
token sequence is the encoding of its bytes if and only if every adjacent token pair is the encoding of its own
bytes. Both halves already satisfy this, so it is enough to re-encode a window around the boundary and widen it
until its first and last tokens form valid pairs with the tokens just outside.
"""

from __future__ import annotations

import base64
import heapq
import re
from array import array
from collections.abc import Callable, Mapping, Sized
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tabwright.llm.arrays import get_list_offsets, lengths_to_offsets, to_list_array
from tabwright.llm.frames import column, text_or_empty, add_computed_columns
from tabwright.operators.tasks import to_numpy

# Pre-tokenization into separately encoded pieces: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers assigned after Unicode 16. They are treated as symbols to match established encoders,
# regardless of the Unicode tables in the installed regex package.
_NEW_UNICODE_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEW_UNICODE_RE = re.compile(
    "["
    + re.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEW_UNICODE_CODE_POINTS
    )
    + "]"
)
_BEYOND_CYRILLIC_RE = re.compile("[^\0-\u052f]")

_PIECE_RE = regex.compile(SPLIT_PATTERN)
# Safe split points: a piece never continues from non-whitespace into whitespace, or from a word or number into
# punctuation.
_PIECE_END_RE = regex.compile(r"\S(?=\s)|[A-Za-z0-9](?=\p{P})")
_LEAF_CHARS = 1 << 16
_LEAF_BYTES = 4
_LEAF_IDS = 1 << 10
_MAX_CACHE_ENTRIES = 1 << 18
_MAX_CACHE_KEY_LENGTH = 64

Tokens = tuple[bytes, ...]


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a vocabulary file on the driver. Each line holds a base64-encoded token and its rank."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def split_pieces(text: str) -> list[str]:
    if not (_BEYOND_CYRILLIC_RE.search(text) and _NEW_UNICODE_RE.search(text)):
        return _PIECE_RE.findall(text, concurrent=False)
    sizes = map(len, _PIECE_RE.findall(_NEW_UNICODE_RE.sub("#", text)))
    return [text[start:end] for start, end in pairwise(accumulate(sizes, initial=0))]


class _BoundedCache(dict):
    """A memoization cache that only stores short keys and is cleared when full."""

    def __init__(self, function: Callable):
        super().__init__()
        self.function = function

    def __missing__(self, key: Sized) -> object:
        value = self.function(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= _MAX_CACHE_ENTRIES:
                self.clear()
            self[key] = value
        return value


class BpeTokenizer:
    """Encodes and decodes individual texts. ``ranks`` maps each token to its id, which is also its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self._spellings = np.full(max(ranks.values()) + 1, None, object)
        self._spellings[list(ranks.values())] = np.array(list(ranks), object)
        self._merged = _BoundedCache(self.merge)
        self._reduced = _BoundedCache(self.reduce)
        self._packed = _BoundedCache(self._pack)

    def merge(self, data: bytes) -> Tokens:
        """Apply standard BPE to a leaf or window: repeatedly merge the lowest-ranked pair, leftmost first on ties."""
        n, get_rank = len(data), self.ranks.get
        ends = list(range(1, n + 1))
        prev_starts = list(range(-1, n))
        heap = [
            (rank, i, i + 1, i + 2)
            for i in range(n - 1)
            if (rank := get_rank(data[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, boundary, end = heapq.heappop(heap)
            if ends[start] != boundary or ends[boundary] != end:
                continue
            ends[start], ends[boundary], prev_starts[end] = end, 0, start
            if (
                start > 0
                and (rank := get_rank(data[prev_starts[start] : end])) is not None
            ):
                heapq.heappush(heap, (rank, prev_starts[start], start, end))
            if end < n and (rank := get_rank(data[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, end, ends[end]))
        return tuple(data[start:end] for start, end in enumerate(ends) if end)

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two adjacent encodings into the encoding of their concatenated bytes."""
        if not left or not right or self._fit(left[-1], right[0]):
            return left + right
        n_left = n_right = 1
        while True:
            prefix, suffix = left[:-n_left], right[n_right:]
            window = self._merged[b"".join(left[-n_left:] + right[:n_right])]
            if prefix and not self._fit(prefix[-1], window[0]):
                n_left *= 2
            elif suffix and not self._fit(window[-1], suffix[0]):
                n_right *= 2
            else:
                return prefix + window + suffix

    def reduce(self, data: bytes) -> Tokens:
        if len(data) <= _LEAF_BYTES:
            return self._merged[data]
        middle = len(data) // 2
        return self.join(self._reduced[data[:middle]], self._reduced[data[middle:]])

    def encode(self, text: str) -> np.ndarray:
        """Encode a text as token ids. No token spans two pieces, so halves split there are simply concatenated."""
        if len(text) > _LEAF_CHARS and (
            boundary := _PIECE_END_RE.search(text, len(text) // 2)
        ):
            return np.concatenate(
                [
                    self.encode(text[: boundary.end()]),
                    self.encode(text[boundary.end() :]),
                ]
            )
        return np.frombuffer(
            b"".join(map(self._packed.__getitem__, split_pieces(text))), np.int32
        )

    def decode(self, ids: np.ndarray) -> bytes | None:
        """Decode ``ids`` to bytes, or return None if any id is out of vocabulary."""
        if len(ids) > _LEAF_IDS:
            parts = [
                self.decode(ids[: len(ids) // 2]),
                self.decode(ids[len(ids) // 2 :]),
            ]
        elif ((ids < 0) | (ids >= len(self._spellings))).any():
            return None
        else:
            parts = self._spellings[ids].tolist()
        return b"".join(parts) if all(parts) else None

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        ids = [self.encode(text) for text in texts.to_pylist()]
        return to_list_array(
            np.concatenate(ids), lengths_to_offsets([len(row) for row in ids])
        )

    def decode_all(self, id_lists: pa.ListArray) -> list[bytes | None]:
        ids = to_numpy(pc.fill_null(pc.list_flatten(id_lists), -1))
        return [
            self.decode(row) for row in np.split(ids, get_list_offsets(id_lists)[1:-1])
        ]

    def _fit(self, first: bytes, second: bytes) -> bool:
        return self._merged[first + second] == (first, second)

    def _pack(self, piece: str) -> bytes:
        data = piece.encode()
        # A piece in the vocabulary is encoded as a single token, even if no merge sequence produces it.
        tokens = (data,) if data in self.ranks else self.reduce(data)
        return array("i", map(self.ranks.__getitem__, tokens)).tobytes()


def encode_texts(
    docs: DataFrame, ranks: Mapping[bytes, int], text_col: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column with the encoding of each full text. Special tokens are treated as plain text.

    Rows are encoded independently without a shuffle, so duplicates are preserved and empty input gives empty output.
    A null or empty text has no tokens. An existing ``token_ids`` column is replaced.
    """
    tokenizer = BpeTokenizer(ranks)
    return add_computed_columns(
        docs,
        text_or_empty(text_col),
        lambda texts: [tokenizer.encode_all(texts)],
        "token_ids array<int>",
    )


def decode_ids(
    df: DataFrame, ranks: Mapping[bytes, int], ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded`` with the bytes of each id list: empty for a null list, null if an id is unknown."""
    tokenizer = BpeTokenizer(ranks)
    return add_computed_columns(
        df, column(ids_col), lambda ids: [tokenizer.decode_all(ids)], "decoded binary"
    )


def round_trip(
    docs: DataFrame, ranks: Mapping[bytes, int], text_col: str = "text"
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` in one Python worker to validate a vocabulary against a corpus."""
    tokenizer = BpeTokenizer(ranks)

    def encode_and_decode(texts: pa.Array) -> list:
        ids = tokenizer.encode_all(texts)
        return [ids, tokenizer.decode_all(ids)]

    return add_computed_columns(
        docs,
        text_or_empty(text_col),
        encode_and_decode,
        "token_ids array<int>, decoded binary",
    )
