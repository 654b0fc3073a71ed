"""Filter a corpus to candidate spans that may share a window with another document, with no false negatives.

A window's anchor is the minimum hash of its fixed-length n-grams (Schleimer et al., "Winnowing"). Identical windows
have the same anchor, and adjacent windows usually do too. A small set of hashes therefore covers all windows,
and a window whose anchor occurs in no other document cannot be a cross-document duplicate.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tabwright.llm.arrays import (
    changes,
    mix64,
    offsets_to_run_ids,
    ranges,
    find_run_offsets,
    compute_window_hashes,
)
from tabwright.llm.census import HashAggregator
from tabwright.operators.tasks import to_numpy

# A page groups the windows of a document that start within the same block of this many tokens.
PAGE_SIZE = 1 << 10

_CHUNK_SIZE = 1 << 15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor: hash, row index, start offset and window count."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def _sliding_window_min(tokens: np.ndarray, window: int, ngram_size: int) -> np.ndarray:
    minima = compute_window_hashes(tokens, ngram_size)
    covered = 1
    while step := min(covered, window - ngram_size + 1 - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima


def find_anchors(
    tokens: np.ndarray, offsets: np.ndarray, window: int, ngram_size: int | None = None
) -> AnchorRuns:
    """Find the anchors of all windows contained in a single text. ``ngram_size`` defaults to half the window."""
    minima = np.zeros(len(tokens), np.uint64)
    for start in range(0, len(tokens) - window + 1, _CHUNK_SIZE):
        chunk = _sliding_window_min(
            tokens[start : start + _CHUNK_SIZE + window - 1],
            window,
            ngram_size or (window + 1) // 2,
        )
        minima[start : start + len(chunk)] = chunk
    limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_run_start = np.append(changes(minima), True)
    is_run_start[offsets] = is_run_start[limits] = True
    runs = np.flatnonzero(is_run_start)
    first_runs = np.searchsorted(runs, offsets[:-1])
    n_runs = np.searchsorted(runs, limits) - first_runs
    run_ids = ranges(first_runs, n_runs)
    rows = np.repeat(np.arange(len(n_runs)), n_runs)
    return AnchorRuns(
        mix64(minima[runs[run_ids]]),
        rows,
        runs[run_ids] - offsets[rows],
        runs[run_ids + 1] - runs[run_ids],
    )


def merge_adjacent_runs(
    starts: np.ndarray, counts: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent runs with equal ``keys``. Return the first run index and window count of each merged run."""
    is_run_start = changes(*keys)
    is_run_start[1:] |= starts[1:] != (starts + counts)[:-1]
    first_runs = find_run_offsets(is_run_start)[:-1]
    return first_runs, np.add.reduceat(counts, first_runs)


def compute_page_ids(
    docs: pa.Table, rows: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Hash the page on which each window starts. Ids are multiples of ``PAGE_SIZE``, so an offset can be added."""
    doc_hashes = mix64(to_numpy(docs["doc_id"]).view(np.uint64)) + to_numpy(
        docs["version"]
    ).view(np.uint64)
    return (
        mix64(doc_hashes[rows] + (starts // PAGE_SIZE).astype(np.uint64)).view(np.int64)
        & -PAGE_SIZE
    )


class FirstOccurrenceIndex(HashAggregator):
    """Aggregator that maps each hash shared by multiple document ids to the first document and a position in it."""

    facts = ("first_doc", "place", "recurs")

    def combine(self, stats: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        doc_ids, positions, is_shared = stats
        first_doc = np.minimum.reduceat(doc_ids, offsets[:-1])
        is_later = doc_ids != first_doc[offsets_to_run_ids(offsets)]
        first_position = np.minimum.reduceat(
            np.where(is_later, np.iinfo(np.int64).max, positions), offsets[:-1]
        )
        return np.stack(
            [
                first_doc,
                first_position,
                np.maximum.reduceat(is_shared | is_later, offsets[:-1]),
            ]
        )

    def matters(self, stats: np.ndarray) -> np.ndarray:
        return stats[2] > 0

    @staticmethod
    def sightings(
        batch: pa.Table, rows: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        return np.stack(
            [to_numpy(batch["doc_id"])[rows], positions, np.zeros_like(positions)]
        )
