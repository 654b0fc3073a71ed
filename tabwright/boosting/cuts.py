"""Exact weighted quantiles and best splits from histograms, without sorting or shuffling rows.

If a feature has at most Q distinct values in a node, all are split candidates. Otherwise candidate j, for j = 1..Q,
is the smallest value whose cumulative weight exceeds j / (Q + 1) of the node's weight. The first pass finds the
bucket containing each candidate, and further passes refine it until it holds a single value. Each pass narrows
the range by a factor of hundreds or more, so a few passes give exact results at any data size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tabwright.boosting.forest import Tree
from tabwright.boosting.histograms import (
    FeatureRange,
    G,
    H,
    Histogram,
    N,
    Probes,
    HistogramRequest,
    gather,
    allocate_buckets,
)
from tabwright.boosting.params import EPSILON, BoostingParams

# Maximum number of buckets returned per pass, at 64 bytes each.
BUCKETS_PER_PASS = 1 << 19

# Gains within this tolerance, relative to the larger one, count as tied.
GAIN_TIE_TOLERANCE = 1e-9


class Cuts(NamedTuple):
    """Split candidates as parallel arrays. ``left`` holds the sums over the node's rows with values up to ``value``.

    A cut with ``is_quantile`` false is a candidate because its feature has low cardinality in the node.
    """

    node: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    left: np.ndarray
    is_quantile: np.ndarray

    def take(self, indices: np.ndarray) -> Cuts:
        return Cuts(*(field[indices] for field in self))


class CutSearch:
    """Finds split candidates for the given leaves. ``request`` is the next histogram request, or None when done.

    ``features`` must match the blocks' features, in order. With a ``tolerance``, a bucket holding less than that
    fraction of its node's weight is cut at its maximum value instead of being refined.
    """

    def __init__(
        self,
        tree: Tree,
        nodes: Sequence[int],
        features: Mapping[str, FeatureRange],
        quantiles: int,
        budget: int,
        tolerance: float = 0.0,
    ):
        self.quantiles = quantiles
        self.budget = budget
        self.tolerance = tolerance
        self.totals: np.ndarray | None = None
        self.cuts = Cuts(
            np.zeros(0, np.intp),
            np.zeros(0, np.intp),
            np.zeros(0),
            np.zeros((0, 3)),
            np.zeros(0, bool),
        )
        feature, node = np.divmod(np.arange(len(features) * len(nodes)), len(nodes))
        low, high, max_distinct = (
            np.array(list(features.values()), float).reshape(-1, 3)[feature].T
        )
        n_rows = np.array([tree.nodes[node_id].n_rows or np.inf for node_id in nodes])
        probes = Probes(
            feature,
            node,
            low,
            high,
            allocate_buckets(np.minimum(max_distinct, n_rows[node]), budget),
        )
        self.request: HistogramRequest | None = HistogramRequest(
            tree, nodes, list(features), probes
        )
        # Cumulative sums at the start of each probe's range and, once known, at its end.
        self._before = np.zeros((len(node), 3))
        self._through = None
        # Number of distinct values seen so far as bucket bounds, per node and feature.
        self._n_values = np.zeros((len(nodes), len(features)))

    def absorb(self, histogram: Histogram) -> None:
        """Update the search with the histogram computed for ``request``."""
        probes = self.request.probes
        probe = histogram.probe
        sums = histogram.sums
        offsets = probe.searchsorted(np.arange(len(probes.node) + 1))
        start_sums, end_sums = self._running_sums(histogram, offsets)
        node = probes.node[probe]
        feature = probes.feature[probe]
        is_single_value = histogram.low == histogram.high

        n_new_values = np.bincount(probe, 2 - is_single_value, len(probes.node)) - (
            0 if self.totals is None else 2
        )
        np.add.at(self._n_values, (probes.node, probes.feature), n_new_values)
        low_cardinality_mask = self._n_values <= self.quantiles
        if self.totals is None:
            self._start(histogram)
        total = self._whole_weight(node, feature)
        maybe_low_cardinality = low_cardinality_mask[node, feature]
        is_quantile = self._targets_passed(
            end_sums[:, H], total
        ) > self._targets_passed(start_sums[:, H], total)
        has_cut = is_quantile | maybe_low_cardinality

        is_resolved = is_single_value | (
            (sums[:, H] < self.tolerance * total) & ~maybe_low_cardinality
        )
        new_cuts = Cuts(node, feature, histogram.high, end_sums, is_quantile).take(
            np.flatnonzero(has_cut & is_resolved)
        )
        cuts = Cuts(*map(np.concatenate, zip(self.cuts, new_cuts)))
        cuts = cuts.take(
            cuts.is_quantile | low_cardinality_mask[cuts.node, cuts.feature]
        )
        self.cuts = cuts.take(np.lexsort((cuts.value, cuts.feature, cuts.node)))

        to_refine = np.flatnonzero(has_cut & ~is_resolved)
        # Pruning by gain is unsafe while a feature may still prove high-cardinality and lose provisional candidates.
        if not maybe_low_cardinality[to_refine].any():
            to_refine = to_refine[
                self._may_matter(
                    node[to_refine], start_sums[to_refine], sums[to_refine]
                )
            ]
        self._before, self._through = start_sums[to_refine], end_sums[to_refine]
        bounds = histogram.low[to_refine], histogram.high[to_refine]
        next_probes = Probes(
            feature[to_refine],
            node[to_refine],
            *bounds,
            allocate_buckets(sums[to_refine, N], self.budget),
        )
        self.request = (
            self.request._replace(probes=next_probes) if len(to_refine) else None
        )

    def _running_sums(
        self, histogram: Histogram, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the node's cumulative sums at the start and end of each bucket."""
        end_sums = np.empty_like(histogram.sums)
        non_empty = np.flatnonzero(np.diff(offsets))
        for start, stop in zip(
            offsets[non_empty].tolist(), offsets[non_empty + 1].tolist()
        ):
            np.add.accumulate(histogram.sums[start:stop], out=end_sums[start:stop])
        if self._through is not None:
            end_sums += self._before[histogram.probe]
            # Reuse the known end sums so floating-point error cannot push a quantile threshold out of the range.
            end_sums[offsets[non_empty + 1] - 1] = self._through[non_empty]
        start_sums = np.roll(end_sums, 1, axis=0)
        start_sums[offsets[non_empty]] = self._before[non_empty]
        return start_sums, end_sums

    def _start(self, histogram: Histogram) -> None:
        self.totals = histogram.totals

    def _whole_weight(self, node: np.ndarray, feature: np.ndarray) -> np.ndarray:
        """Return the total weight used for quantiles: the node's weight, including rows with missing values."""
        return self.totals[node, H]

    def _targets_passed(self, weight: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Count the quantile thresholds ``j * total / (Q + 1) + EPSILON`` that ``weight`` exceeds."""
        steps = np.divide(
            (weight - EPSILON) * (self.quantiles + 1),
            total,
            out=np.zeros(len(weight)),
            where=total > 0,
        )
        return np.clip(np.ceil(steps) - 1, 0, self.quantiles)

    def _may_matter(
        self, node: np.ndarray, start_sums: np.ndarray, sums: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the unresolved buckets to refine in another pass."""
        return np.ones(len(node), bool)


class SplitSearch(CutSearch):
    """Finds each node's best split, pruning buckets that cannot improve on the best gain so far."""

    def __init__(
        self,
        tree: Tree,
        nodes: Sequence[int],
        features: Mapping[str, FeatureRange],
        params: BoostingParams,
        budget: int,
        tolerance: float,
    ):
        super().__init__(tree, nodes, features, params.quantiles, budget, tolerance)
        self.params = params

    def best(self) -> tuple[Cuts, np.ndarray]:
        """Return the best cut and its gain for each node whose best gain exceeds ``gamma``."""
        return select_best_cuts(
            self.cuts,
            self.cuts.node,
            self.totals,
            self.params.reg_lambda,
            self.params.gamma,
        )

    def _may_matter(
        self, node: np.ndarray, start_sums: np.ndarray, sums: np.ndarray
    ) -> np.ndarray:
        gain_threshold = np.full(len(self.totals), self.params.gamma, np.float64)
        cuts, gains = self.best()
        gain_threshold[cuts.node] = gains * (1 - 1000 * GAIN_TIE_TOLERANCE)
        # Gradients lie in [-1, 1], so the sums at any cut inside a bucket fall within a known bounding box. Gain is
        # convex in these sums, so its maximum is at one of the corners.
        corner_gains = [
            gain(
                start_sums[:, G] + (sums[:, G] + sign * sums[:, N]) / 2,
                start_sums[:, H] + h,
                self.totals[node],
                self.params.reg_lambda,
            )
            for sign in (-1, 1)
            for h in (0, sums[:, H])
        ]
        return np.max(corner_gains, axis=0) >= gain_threshold[node]


def compute_leaf_value(g: np.ndarray, h: np.ndarray, reg_lambda: float) -> np.ndarray:
    """Return the leaf value that minimizes the second-order loss for the given gradient and Hessian sums."""
    return g / (np.maximum(h, 0) + reg_lambda + EPSILON)


def gain(
    g_left: np.ndarray, h_left: np.ndarray, totals: np.ndarray, reg_lambda: float
) -> np.ndarray:
    """Return the split gain: the child scores minus the parent score, where a score is G times the leaf value."""
    g, h = totals[:, G], totals[:, H]
    left, right, parent = (
        g_sum * compute_leaf_value(g_sum, h_sum, reg_lambda)
        for g_sum, h_sum in ((g_left, h_left), (g - g_left, h - h_left), (g, h))
    )
    return left + right - parent


def select_best_cuts(
    cuts: Cuts,
    group_ids: np.ndarray,
    totals: np.ndarray,
    reg_lambda: float,
    min_gain: float = 0.0,
) -> tuple[Cuts, np.ndarray]:
    """Select each group's highest-gain cut above ``min_gain`` with rows on both sides. Ties go to the first cut."""
    gains = gain(cuts.left[:, G], cuts.left[:, H], totals[cuts.node], reg_lambda)
    valid = np.flatnonzero(
        (cuts.left[:, N] < totals[cuts.node, N]) & (gains > min_gain)
    )
    max_gains = np.zeros(group_ids.max(initial=0) + 1)
    np.maximum.at(max_gains, group_ids[valid], gains[valid])
    tied = valid[gains[valid] >= max_gains[group_ids[valid]] * (1 - GAIN_TIE_TOLERANCE)]
    best_indices = tied[np.unique(group_ids[tied], return_index=True)[1]]
    return cuts.take(best_indices), gains[best_indices]


def run_searches(samples_df: DataFrame, searches: Mapping[int, CutSearch]) -> None:
    """Run several models' searches to completion, sharing each pass over the data."""
    while requests := {
        model: search.request
        for model, search in searches.items()
        if search.request is not None
    }:
        for model, histogram in gather(samples_df, requests).items():
            searches[model].absorb(histogram)
