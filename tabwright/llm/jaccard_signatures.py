"""Jaccard join candidate filter (Deng et al., "An Efficient Partition Based Method for Exact Set Similarity Joins").

Two similar sets differ in at most H shingles, where H depends on their sizes. Sets are grouped into size bands, and
each band hash-partitions the shingle space into its own number of segments. A set is indexed in its own band by its
subset in every segment, and by each 1-deletion of those subsets (the subset with one shingle removed).

A set probes each band that may contain a match no larger than itself, allocating a budget of H + 1 units across its
segments. One unit retrieves the sets with the same subset in that segment; a second retrieves those that differ by
one shingle. A set that is not retrieved differs by at least the allocated units, so it cannot match. Units are
allocated to the segments with the shortest posting lists.

Most signatures are 1-deletions, and most sets have no match. Matching sets have identical subsets in all but at most
H segments, so counting only the full subsets is enough to prune sets that cannot match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tabwright.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_run_ids,
    ranges,
    split_words,
    to_list_array,
)
from tabwright.llm.census import HashLookup, HashAggregator

# Each signature packs two counts into one integer: full subsets in the high 32 bits, 1-deletions in the low 32 bits.
_WHOLE_SEGMENT = 1 << 32


def count_shingles(offsets: np.ndarray, width: int) -> np.ndarray:
    """Count the shingles in each text, including duplicates. A non-empty text shorter than ``width`` words has one."""
    n_words = np.diff(offsets)
    return np.maximum(n_words - width + 1, np.minimum(n_words, 1))


def iter_shingle_words(
    tokens: np.ndarray, offsets: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Yield the first word of every shingle, then the second, and so on, padding short texts with 0."""
    counts = count_shingles(offsets, width)
    starts = ranges(offsets[:-1], counts)
    ends = offsets[1:].repeat(counts)
    for i in range(width):
        yield tokens.take(starts + i, mode="clip") * (starts + i < ends)


def _get_size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each size, where band b covers sizes 2^(b - 1) to 2^b - 1."""
    return np.frexp(sizes)[1].astype(np.int64)


class _SegmentedSets:
    """The shingle sets of a batch, partitioned into segments once per ``visit``: a set and one band that it probes."""

    def __init__(self, texts: pa.ChunkedArray, width: int, threshold: Fraction):
        shingles, self.sizes = self._sets(texts, width)
        numerator, denominator = threshold.as_integer_ratio()
        index_band = _get_size_band(self.sizes)
        min_band = _get_size_band(-(-self.sizes * numerator // denominator))
        n_bands = (index_band - min_band + 1) * (self.sizes > 0)
        self.text_of_visit = offsets_to_run_ids(lengths_to_offsets(n_bands))
        bands = ranges(min_band, n_bands)
        self.is_home = bands == index_band[self.text_of_visit]

        sizes = self.sizes[self.text_of_visit]
        max_sizes = (1 << bands) - 1
        n_segments = max_sizes * (denominator - numerator) // numerator + 1
        self.units = (sizes + np.minimum(sizes, max_sizes)) * (
            denominator - numerator
        ) // (denominator + numerator) + 1
        # In its own band, a set is also probed by larger sets, which may differ from it by more shingles.
        self.most_differing = np.where(
            self.is_home, sizes * (denominator - numerator) // numerator, self.units - 1
        )
        self.segments = lengths_to_offsets(n_segments)
        self.visit_of_segment = offsets_to_run_ids(self.segments)

        shingles = shingles[
            ranges(lengths_to_offsets(self.sizes)[self.text_of_visit], sizes)
        ]
        local_segment_ids = (shingles >> np.uint64(33)).view(
            np.int64
        ) * n_segments.repeat(sizes) >> 31
        self.segment_of_shingle = self.segments[:-1].repeat(sizes) + local_segment_ids
        # Hash a subset as the sum of its shingle hashes and its segment hash, so a 1-deletion is a subtraction.
        sums = mix64(mix64(ranges(bands << 32, n_segments).view(np.uint64)))
        np.add.at(sums, self.segment_of_shingle, shingles)
        self.subsets, self.deletions = mix64(sums), mix64(
            sums[self.segment_of_shingle] - shingles
        )

    @staticmethod
    def _sets(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(pc.ascii_lower(texts))
        row_ids = offsets_to_run_ids(
            lengths_to_offsets(count_shingles(words.bounds, width))
        )
        shingles = np.zeros(len(row_ids), np.uint64)
        for next_words in iter_shingle_words(words.hashes(), words.bounds, width):
            shingles = mix64(shingles + next_words)
        is_first = ~pd.Index(shingles + row_ids.view(np.uint64)).duplicated()
        return shingles[is_first], np.bincount(row_ids[is_first], minlength=len(texts))

    def allocate(
        self, one_unit_cost: np.ndarray, two_unit_cost: np.ndarray
    ) -> np.ndarray:
        """Allocate 0 to 2 units to each segment, choosing the lowest-cost units for each (set, band) pair."""
        order = np.lexsort(
            (
                np.stack([one_unit_cost, two_unit_cost], axis=1).ravel(),
                self.visit_of_segment.repeat(2),
            )
        )
        return np.bincount(
            order[ranges(2 * self.segments[:-1], self.units)] // 2,
            minlength=len(self.subsets),
        )

    def per_text(self, *entries: tuple[np.ndarray, np.ndarray]) -> pa.ListArray:
        """Group (segments, values) pairs into one list of values per text."""
        segments, values = map(np.concatenate, zip(*entries))
        row_ids = self.text_of_visit[self.visit_of_segment[segments]]
        offsets = lengths_to_offsets(np.bincount(row_ids, minlength=len(self.sizes)))
        return to_list_array(
            values[row_ids.argsort(kind="stable")].view(np.int64), offsets
        )


def _build_metadata_columns(
    batch: pa.Table, sets: _SegmentedSets
) -> dict[str, pa.ChunkedArray | np.ndarray]:
    n_bytes = pc.binary_length(batch["text"])
    return {
        "doc_id": batch["doc_id"],
        "digest": batch["digest"],
        "n_bytes": n_bytes,
        "n_shingles": sets.sizes,
    }


class CandidateFilter(HashAggregator):
    """Compute each text's size and flag it as ``may_match`` if enough of its subsets occur in other texts."""

    facts = ("holders",)
    fact_types = {"holders": np.int8}
    result_schema = (
        "doc_id long, digest binary, n_bytes int, n_shingles long, may_match boolean"
    )

    def __init__(self, width: int, threshold: Fraction):
        self.width, self.threshold = width, threshold

    def n_ranges(self, n_batches: int) -> int:
        """Scale the range count by the subsets' share of all signatures, with a minimum since short texts raise it."""
        return math.ceil(
            n_batches * max(2 * (1 - self.threshold) / (2 - self.threshold), 1 / 4)
        )

    def observe(self, batch: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        subsets = _SegmentedSets(batch["text"], self.width, self.threshold).subsets
        return subsets, np.ones((1, len(subsets)), np.int64)

    def combine(self, stats: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.add.reduceat(stats, offsets[:-1], axis=1).clip(max=2)

    def matters(self, stats: np.ndarray) -> np.ndarray:
        return stats[0] > 1

    def conclude(self, batch: pa.Table, lookup: HashLookup) -> pa.Table:
        sets = _SegmentedSets(batch["text"], self.width, self.threshold)
        shared_segments, _ = lookup(sets.subsets)
        n_unique = np.diff(sets.segments) - np.bincount(
            sets.visit_of_segment[shared_segments], minlength=len(sets.units)
        )
        may_match = np.isin(
            np.arange(len(batch)), sets.text_of_visit[n_unique <= sets.most_differing]
        )
        return pa.table(_build_metadata_columns(batch, sets) | {"may_match": may_match})


class SignatureAggregator(HashAggregator):
    """Compute the posting lists that each text is indexed in (``posted``) and looks up (``probes``).

    Every signature is counted across all input texts. The counts serve as allocation costs and identify the lists
    that involve no other set, which are omitted. The posting list for a 1-deletion is keyed by the bitwise
    complement of the resulting subset's signature.
    """

    facts = ("counts",)
    result_schema = "doc_id long, digest binary, n_bytes int, n_shingles long, posted array<long>, probes array<long>"

    def __init__(self, width: int, threshold: Fraction):
        self.width, self.threshold = width, threshold

    def observe(self, batch: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        sets = _SegmentedSets(batch["text"], self.width, self.threshold)
        counts = np.repeat(
            [_WHOLE_SEGMENT, 1], [len(sets.subsets), len(sets.deletions)]
        )
        return np.concatenate([sets.subsets, sets.deletions]), counts[None]

    def combine(self, stats: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        # The counts only guide the allocation, so it is safe to cap them to avoid overflow.
        n_subsets, n_deletions = (
            np.add.reduceat(n, offsets[:-1]).clip(max=2**31 - 1)
            for n in self._counts(stats)
        )
        return (n_subsets * _WHOLE_SEGMENT + n_deletions)[None]

    def matters(self, stats: np.ndarray) -> np.ndarray:
        n_subsets, n_deletions = self._counts(stats)
        return (n_subsets > 0) & (n_subsets + n_deletions > 1)

    def conclude(self, batch: pa.Table, lookup: HashLookup) -> pa.Table:
        sets = _SegmentedSets(batch["text"], self.width, self.threshold)
        (segments, subset_stats), (shingles, deletion_stats) = lookup(
            sets.subsets
        ), lookup(sets.deletions)
        subsets = sets.subsets[segments]
        deletions = sets.deletions[shingles]
        deletion_segments = sets.segment_of_shingle[shingles]
        (n_equal, n_larger), (n_smaller, _) = self._counts(subset_stats), self._counts(
            deletion_stats
        )

        n = len(sets.subsets)
        one_unit_cost = np.bincount(segments, n_equal - 1, n)
        two_unit_cost = (
            one_unit_cost
            + np.bincount(segments, n_larger, n)
            + np.bincount(deletion_segments, n_smaller, n)
        )
        units = sets.allocate(one_unit_cost, two_unit_cost)
        is_index_band = sets.is_home[sets.visit_of_segment]

        def filter_entries(
            segment_ids: np.ndarray, list_keys: np.ndarray, mask: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            return segment_ids[mask], list_keys[mask]

        postings = sets.per_text(
            filter_entries(segments, subsets, is_index_band[segments]),
            filter_entries(
                deletion_segments, ~deletions, is_index_band[deletion_segments]
            ),
        )
        probes = sets.per_text(
            filter_entries(segments, subsets, (units[segments] > 0) & (n_equal > 1)),
            filter_entries(segments, ~subsets, (units[segments] > 1) & (n_larger > 0)),
            filter_entries(deletion_segments, deletions, units[deletion_segments] > 1),
        )
        return pa.table(
            _build_metadata_columns(batch, sets)
            | {"posted": postings, "probes": probes}
        )

    @staticmethod
    def _counts(stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return stats[0] >> 32, stats[0] & _WHOLE_SEGMENT - 1
