"""Batched suffix array construction by grouping (Baier, "Linear-time Suffix Sorting", 2016).

Suffixes are initially grouped by their first byte. Phase one processes the groups in descending order. Each member's
previous smaller suffix extends its prefix with the member's and moves to a new group just above its old one. When a
group is processed, its members share their entire longest Lyndon prefix. Phase two processes the groups in ascending
order and ranks their members by the suffix following that prefix, which is already ranked. The algorithm needs
neither lexicographic renaming nor recursion.

Groups depend on each other only within a text, so each step processes the next group of every text with vectorized
operations; only the members of those groups are ever sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tabwright.llm.arrays import changes, offsets_to_run_ids, ranges, find_run_offsets


class _GroupingStep(NamedTuple):
    """Groups finalized in one step. Consecutive members form a run, and ``after`` holds each run's successor."""

    members: np.ndarray
    runs: np.ndarray
    after: np.ndarray


class _SuffixGroups:
    """Ordered suffix groups. Each occupies contiguous suffix array slots and uses its first slot as its id.

    Member lists in ``_listed`` are append-only; stale entries for suffixes that changed group are skipped on read.
    """

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.of_suffix, self.ending_at, self._end, self._list_start, self._list_size = (
            np.empty((5, n + 1), np.int32)
        )
        self._listed = np.empty(2 * n, np.int32)
        self._n_listed = 0
        order = np.argsort(symbols, kind="stable")
        offsets = find_run_offsets(changes(symbols[order]))
        self._open(order, offsets, offsets[:-1])

    def members(self, groups: np.ndarray) -> np.ndarray:
        sizes = self._list_size[groups]
        candidates = self._listed[ranges(self._list_start[groups], sizes)]
        return candidates[self.of_suffix.take(candidates) == groups.repeat(sizes)]

    def promote(self, suffixes: np.ndarray, prefix_counts: np.ndarray) -> None:
        """Move suffixes to their groups' highest slots, forming new groups by the number of prefixes appended."""
        old_groups = self.of_suffix.take(suffixes).astype(np.int64)
        keys = old_groups * len(self._end) + prefix_counts
        order = keys.argsort(kind="stable")
        old_groups = old_groups[order]
        offsets = find_run_offsets(changes(keys[order]))
        old_offsets = find_run_offsets(changes(old_groups))
        source_groups = old_groups[old_offsets[:-1]]
        n_moved = old_offsets[1:] - old_offsets[:-1]
        self._end[source_groups] = ends = self._end[source_groups] - n_moved
        is_nonempty = ends > source_groups
        self.ending_at[ends[is_nonempty]] = source_groups[is_nonempty]
        self._open(suffixes[order], offsets, ranges(ends, n_moved)[offsets[:-1]])

    def _open(
        self, suffixes: np.ndarray, offsets: np.ndarray, groups: np.ndarray
    ) -> None:
        sizes = offsets[1:] - offsets[:-1]
        self.of_suffix[suffixes] = groups.repeat(sizes)
        self._end[groups], self.ending_at[groups + sizes] = groups + sizes, groups
        self._list_start[groups], self._list_size[groups] = (
            self._n_listed + offsets[:-1],
            sizes,
        )
        self._listed[self._n_listed : self._n_listed + len(suffixes)] = suffixes
        self._n_listed += len(suffixes)


def _group_by_lyndon_prefix(
    groups: _SuffixGroups, slot_offsets: np.ndarray
) -> Iterator[_GroupingStep]:
    # Unprocessed suffixes form a linked list, in which a run is preceded by its previous smaller suffix.
    prev_suffix, next_suffix = (
        np.arange(slot_offsets[-1], dtype=np.int32) + shift for shift in (-1, 1)
    )
    starts = slot_offsets[:-1]
    cursors = slot_offsets[1:]
    while (is_active := cursors > starts).any():
        starts = starts[is_active]
        cursors = groups.ending_at[cursors[is_active]]
        members = groups.members(cursors)
        predecessors = prev_suffix.take(members)
        is_run_start = np.ones(len(members), bool)
        is_run_start[1:] = predecessors[1:] != members[:-1]
        runs = find_run_offsets(is_run_start)
        prev_smaller = predecessors[is_run_start]
        successors = next_suffix.take(members[runs[1:] - 1])
        next_suffix[prev_smaller], prev_suffix[successors] = successors, prev_smaller
        groups.promote(prev_smaller, runs[1:] - runs[:-1])
        yield _GroupingStep(members, runs, successors)


def _rank_within_groups(ranks: np.ndarray, steps: list[_GroupingStep]) -> None:
    """Replace each suffix's group id with its rank in place, ordering by prefix repeat count, then successor rank."""
    for members, runs, successors in reversed(steps):
        sizes = runs[1:] - runs[:-1]
        positions = np.arange(len(members))
        groups = ranks.take(members)
        remaining_repeats = (runs[1:] - 1).repeat(sizes) - positions
        order = (
            (groups + remaining_repeats) * len(ranks)
            + ranks.take(successors).repeat(sizes)
        ).argsort()
        ranks[members[order]] = (
            groups + positions - np.maximum.accumulate(positions * changes(groups))
        )


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build each byte string's suffix array, as positions in ``data`` delimited by the same ``offsets``."""
    # Insert a sentinel smaller than any byte at each offset. Texts get disjoint symbols and so disjoint slots.
    n_sentinels = len(offsets)
    symbols = np.insert(
        n_sentinels + 256 * offsets_to_run_ids(offsets) + data,
        offsets,
        np.arange(n_sentinels),
    )
    is_byte = symbols >= n_sentinels
    groups = _SuffixGroups(symbols)
    del symbols
    _rank_within_groups(
        groups.of_suffix, list(_group_by_lyndon_prefix(groups, offsets + n_sentinels))
    )
    suffixes = np.empty(len(data), np.intp)
    suffixes[groups.of_suffix[:-1][is_byte] - n_sentinels] = np.arange(len(data))
    return suffixes
