"""Gradient-boosted trees over the small integer features of candidate spans.

The training set is small and bounded, so the model is fitted in memory to avoid a Spark job per tree level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_N_BINS = 64
_DEPTH = 5
_LEARNING_RATE = 0.3
_L2 = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Array-backed complete binary trees. Node n routes to 2n + 1 if its feature exceeds its threshold, else to 2n."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each row."""
        trees = np.arange(len(self.leaves))[:, None]
        row_indices = np.arange(len(rows))
        nodes = np.ones((len(trees), len(rows)), np.intp)
        rows = np.minimum(rows, _N_BINS - 1)
        for _ in range(_DEPTH):
            nodes = 2 * nodes + (
                rows[row_indices, self.features[trees, nodes]] > self.cuts[trees, nodes]
            )
        return self.leaves[trees, nodes - (1 << _DEPTH)].sum(axis=0)


def _find_best_cuts(
    bins: np.ndarray, n_nodes: int, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the feature and split threshold with the highest second-order gain for each node.

    ``bins`` holds each row's indices into the flattened histogram.
    """
    n_features = bins.shape[1]

    def build_cumulative_histogram(values: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            bins.ravel(), np.repeat(values, n_features), n_nodes * n_features * _N_BINS
        )
        return histogram.reshape(n_nodes, n_features, _N_BINS).cumsum(axis=2)

    g = build_cumulative_histogram(residuals)
    h = build_cumulative_histogram(hessians)
    gains = g**2 / (h + _L2) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + _L2)
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), _N_BINS)


def fit_trees(rows: np.ndarray, labels: np.ndarray, n_trees: int) -> BoostedTrees:
    """Fit trees sequentially, minimizing log loss with Newton boosting."""
    rows = np.minimum(rows, _N_BINS - 1)
    shape = (n_trees, 1 << _DEPTH)
    row_indices = np.arange(len(rows))
    margins = np.zeros(len(rows))
    model = BoostedTrees(
        np.zeros(shape, np.intp), np.zeros(shape, np.intp), np.zeros(shape)
    )
    feature_bins = rows + _N_BINS * np.arange(rows.shape[1])
    for features, thresholds, leaves in zip(model.features, model.cuts, model.leaves):
        probabilities = (1 + np.tanh(margins / 2)) / 2
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        nodes = np.ones(len(rows), np.intp)
        for width in 1 << np.arange(_DEPTH):
            bins = feature_bins + (nodes[:, None] - width) * rows.shape[1] * _N_BINS
            features[width : 2 * width], thresholds[width : 2 * width] = (
                _find_best_cuts(bins, width, residuals, hessians)
            )
            nodes = 2 * nodes + (rows[row_indices, features[nodes]] > thresholds[nodes])
        nodes -= len(leaves)
        newton_steps = np.bincount(nodes, residuals, len(leaves)) / (
            np.bincount(nodes, hessians, len(leaves)) + _L2
        )
        leaves[:] = _LEARNING_RATE * newton_steps
        margins += leaves[nodes]
    return model
