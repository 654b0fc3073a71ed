"""NumPy views of Arrow text arrays. A batch of texts is a flat array of values plus the offsets that delimit them."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tabwright.operators.tasks import to_numpy

# The odd number nearest to 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive runs with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column. The first row is always True."""
    is_changed = np.ones(len(columns[0]), bool)
    is_changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_changed


def find_run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Return run offsets, given a mask of the first row in each run."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def iter_slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total size, excluding the last row, is below ``limit``."""
    offsets = find_run_offsets(
        changes(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return map(slice, offsets, offsets[1:])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values * _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    return mixed


def compute_window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` values by repeatedly doubling the window size."""
    hashes = values.astype(np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] + np.uint64(current_width)) + hashes[step:]
        current_width += step
    return mix64(hashes)


def as_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a UTF-8 string or binary array. Nulls are treated as empty."""
    texts = as_array(pc.fill_null(texts.cast(pa.large_binary()), b""))
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return to_numpy(pc.list_flatten(lists))


def get_list_offsets(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return lengths_to_offsets(to_numpy(pc.fill_null(pc.list_value_length(lists), 0)))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a text batch. ``codes`` index ``vocabulary`` and are equal iff the words are."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join each span of words into a space-separated string."""
        words = self.vocabulary.cast(pa.string()).take(
            self.codes[ranges(starts, lengths)]
        )
        return pc.binary_join(to_list_array(words, lengths_to_offsets(lengths)), " ")


def split_words(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    """Split texts on ASCII whitespace. Null texts produce no words."""
    parts = pc.ascii_split_whitespace(as_array(texts))
    flat_parts = pc.list_flatten(parts)
    is_word = to_numpy(pc.binary_length(flat_parts)) > 0
    encoded = pc.dictionary_encode(flat_parts)
    return TokenizedTexts(
        to_numpy(encoded.indices)[is_word],
        lengths_to_offsets(is_word)[get_list_offsets(parts)],
        encoded.dictionary,
    )


def union_components(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the nodes in ``a`` and ``b`` pairwise, updating ``labels`` in place to each component's smallest node."""
    while (needs_union := labels[a] != labels[b]).any():
        a = labels[a[needs_union]]
        b = labels[b[needs_union]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]
