"""Split candidates and best splits over a full DataFrame, for inspecting how the next tree would split its root.

``gradient`` and ``weight`` are SQL expressions; after ``predict`` they are ``label - probability`` and
``HESSIAN_EXPR``. Missing values are never candidates: their rows count toward the total weight and go right.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from tabwright.boosting.blocks import pack
from tabwright.boosting.cuts import (
    BUCKETS_PER_PASS,
    CutSearch,
    select_best_cuts,
    run_searches,
)
from tabwright.boosting.forest import ROOT_NODE_ID, Node, Tree
from tabwright.boosting.histograms import H, Histogram, N, compute_feature_ranges
from tabwright.sources.workspace import cached, create_local_dataframe

HESSIAN_EXPR = "probability * (1 - probability)"


class _NonNullWeightCutSearch(CutSearch):
    """Computes quantiles over the weight of non-null rows only, so every quantile of every feature is reachable."""

    def _start(self, histogram: Histogram) -> None:
        super()._start(histogram)
        self.weights = np.bincount(
            histogram.probe, histogram.sums[:, H], len(self.request.features)
        )

    def _whole_weight(self, node: np.ndarray, feature: np.ndarray) -> np.ndarray:
        return self.weights[feature]

    def _targets_passed(self, weight: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.floor(
            np.divide(
                weight * (self.quantiles + 1),
                total,
                out=np.zeros(len(weight)),
                where=total > 0,
            )
        )

    def quantiles_of(self, feature: int) -> np.ndarray:
        """Return the feature's first cut that reaches the j-th quantile threshold, for j = 1..Q."""
        feature_cuts = self.cuts.take(self.cuts.feature == feature)
        n_reached = self._targets_passed(
            feature_cuts.left[:, H], self.weights[feature_cuts.feature]
        )
        return feature_cuts.value.take(
            n_reached.searchsorted(np.arange(1, self.quantiles + 1)), mode="clip"
        )


def _run_root_search(
    kind: type[CutSearch],
    rows: DataFrame,
    features: Sequence[str],
    gradient: str,
    weight: str,
    quantiles: int,
    tolerance: float = 0.0,
) -> CutSearch:
    blocks_df = pack(
        rows, features, {"g": f"DOUBLE({gradient})", "h": f"DOUBLE({weight})"}
    )
    with cached(blocks_df.selectExpr("*", "0 AS model")) as sample_df:
        search = kind(
            Tree({ROOT_NODE_ID: Node()}),
            [ROOT_NODE_ID],
            compute_feature_ranges(sample_df, features),
            quantiles,
            BUCKETS_PER_PASS,
            tolerance,
        )
        run_searches(sample_df, {0: search})
    return search


def compute_weighted_cuts(
    rows: DataFrame, features: Sequence[str], weight: str, quantiles: int = 5
) -> DataFrame:
    """Return each feature's exact, distinct split candidates as ``(feature, cut_no, cut, weight_left)``."""
    cuts = _run_root_search(CutSearch, rows, features, "0", weight, quantiles).cuts
    cut_numbers = (
        np.arange(len(cuts.feature)) - cuts.feature.searchsorted(cuts.feature) + 1
    )
    records = zip(
        (features[i] for i in cuts.feature), cut_numbers, cuts.value, cuts.left[:, H]
    )
    return create_local_dataframe(
        rows.sparkSession,
        records,
        "feature string, cut_no int, cut double, weight_left double",
    )


def estimate_weighted_cuts(
    rows: DataFrame,
    features: Sequence[str],
    weight: str,
    quantiles: int = 33,
    tolerance: float = 0.005,
) -> DataFrame:
    """Return approximate quantiles as ``(feature, cut_no, cut, total_weight)``. Each feature's j-th cut has a weighted
    rank within ``tolerance`` of ``j / (quantiles + 1)``. One pass is usually enough, regardless of table size.
    """
    search = _run_root_search(
        _NonNullWeightCutSearch, rows, features, "0", weight, quantiles, tolerance
    )
    records = [
        (features[i], cut_no, value, search.weights[i])
        for i in np.unique(search.cuts.feature)
        for cut_no, value in enumerate(search.quantiles_of(i), start=1)
    ]
    return create_local_dataframe(
        rows.sparkSession,
        records,
        "feature string, cut_no int, cut double, total_weight double",
    )


def find_best_root_splits(
    rows: DataFrame,
    features: Sequence[str],
    gradient: str,
    weight: str,
    quantiles: int = 5,
    reg_lambda: float = 1.0,
) -> DataFrame:
    """Return each feature's candidate with the largest positive gain; ``is_best`` flags the best split overall."""
    search = _run_root_search(CutSearch, rows, features, gradient, weight, quantiles)
    cuts, gains = select_best_cuts(
        search.cuts, search.cuts.feature, search.totals, reg_lambda
    )
    best_cut, _ = select_best_cuts(cuts, cuts.node, search.totals, reg_lambda)
    n_rows = int(search.totals[0, N])
    records = [
        (
            features[i],
            value,
            gain,
            int(n_left),
            n_rows - int(n_left),
            i in best_cut.feature,
        )
        for i, value, gain, n_left in zip(
            cuts.feature, cuts.value, gains, cuts.left[:, N]
        )
    ]
    schema = "feature string, split_value double, gain double, n_left bigint, n_right bigint, is_best boolean"
    return create_local_dataframe(rows.sparkSession, records, schema)
