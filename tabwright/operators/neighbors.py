"""Mutual information between a continuous feature and a class label, using nearest neighbors (Ross, PLoS ONE 2014).

For each row, take the distance to its k-th nearest neighbor of the same class, and let m be the number of rows of any
class that are closer, itself included. With N rows, c in the row's class, and psi the digamma function,

    MI = psi(N) + mean(psi(k) - psi(c) - psi(m)).

The estimator is usually run after adding random jitter to break ties. Here psi(m) is instead averaged over all
possible tie-breaking orders. The result is deterministic and can be computed from one "cell" (a value and its
per-class row counts) per distinct value, so low-cardinality features are cheap regardless of row count.

High-cardinality features are range-partitioned into slices. A cell with k same-class cells on both sides is
computed locally within its slice. For the few remaining edge cells, the neighborhood is derived from the slices'
boundary cells, and every slice that it overlaps contributes partial neighbor counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabwright.operators.ordering import (
    SLICE_COL,
    UNSLICED,
    assign_bounded_slices,
    window,
)
from tabwright.operators.reshape import (
    COLUMN_INDEX,
    aggregate,
    attach_column_names,
    with_columns,
)
from tabwright.operators.scoring import (
    BINARY_CLASSES,
    count_column_names,
    aggregate_value_cells,
)
from tabwright.operators.tasks import register_module_by_value, to_numpy
from tabwright.sources.workspace import checkpoint

# Row counts strictly inside a neighborhood and on its boundary, for all classes and for the cell's own class.
_NEIGHBOR_COUNT_COLUMNS = ("inside", "inside_same", "tied", "tied_same")
_EDGE_SCHEMA = f"{COLUMN_INDEX} int, {SLICE_COL} int, label bigint, value double, n bigint, low double, high double"
_PARTIAL_RESULT_SCHEMA = (
    f"{COLUMN_INDEX} int, label bigint, value double, n bigint, settled double, "
    + ", ".join(f"{name} bigint" for name in _NEIGHBOR_COUNT_COLUMNS)
)
_STEP_FRACTION = 1 / 256

register_module_by_value(__name__)


def neighbor_mutual_information(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    classes: Sequence[object] = BINARY_CLASSES,
    n_neighbors: int = 3,
) -> DataFrame:
    """Estimate each feature's ``mi`` in nats over its ``n_rows`` non-null rows, excluding single-row classes."""
    cells = checkpoint(aggregate_value_cells(df, columns, label, classes))
    scores = attach_column_names(
        neighbor_mi_from_cells(cells, count_column_names(classes), n_neighbors), columns
    )
    return scores.selectExpr("feature", "coalesce(n_rows, 0) AS n_rows", "mi")


def neighbor_mi_from_cells(
    cells: DataFrame, counts: Sequence[str], n_neighbors: int = 3
) -> DataFrame:
    """Compute ``(_column, n_rows, mi)`` from stored cells ``(_column, value, counts...)``, one per distinct value."""
    totals = aggregate(
        cells, [COLUMN_INDEX], {"cells": "count(1)", **{c: f"sum({c})" for c in counts}}
    ).collect()
    class_sizes = {
        row[0]: np.array([size if size > 1 else 0 for size in row[2:]])
        for row in totals
    }
    estimator = _NeighborMIEstimator(list(counts), class_sizes, n_neighbors)
    sliced_df, is_sliced = assign_bounded_slices(
        cells, ["value"], [COLUMN_INDEX], sum(row.cells for row in totals)
    )
    if is_sliced:
        edges_df = (
            _get_boundary_cells(sliced_df, counts, 2 * n_neighbors)
            .groupBy(COLUMN_INDEX)
            .applyInArrow(
                lambda table: estimator.edge_neighborhoods(table), _EDGE_SCHEMA
            )
        )
        cogrouped = sliced_df.groupBy(COLUMN_INDEX, SLICE_COL).cogroup(
            edges_df.groupBy(COLUMN_INDEX, SLICE_COL)
        )
        partials = cogrouped.applyInArrow(
            lambda table, edges: estimator.scan_slice(table, edges),
            _PARTIAL_RESULT_SCHEMA,
        )
    else:
        partials = sliced_df.groupBy(COLUMN_INDEX, SLICE_COL).applyInArrow(
            lambda table: estimator.scan_slice(table), _PARTIAL_RESULT_SCHEMA
        )
    return partials.groupBy(COLUMN_INDEX).applyInArrow(
        lambda table: estimator.finish(table),
        f"{COLUMN_INDEX} int, n_rows bigint, mi double",
    )


def _get_boundary_cells(
    sliced_df: DataFrame, counts: Sequence[str], depth: int
) -> DataFrame:
    """Return the first and last ``depth`` cells per class and slice, ranked from the nearer end."""
    long_df = sliced_df.filter(f"{SLICE_COL} != {UNSLICED}").selectExpr(
        COLUMN_INDEX,
        SLICE_COL,
        "value",
        f"posexplode(array({', '.join(counts)})) AS (label, n)",
    )
    bidirectional_df = long_df.filter("n > 0").selectExpr(
        "*", "explode(array(1, -1)) AS direction"
    )
    rank_expr = f"row_number() OVER ({window([COLUMN_INDEX, SLICE_COL, 'label', 'direction'], ['direction * value'])})"
    boundary_df = with_columns(bidirectional_df, {"depth": rank_expr}).filter(
        f"depth <= {depth}"
    )
    return aggregate(
        boundary_df,
        [COLUMN_INDEX, SLICE_COL, "label", "value", "n"],
        {"depth": "min(depth)"},
    )


class _NeighborMIEstimator:
    """Executor-side estimation steps. ``sizes`` holds each feature's row count per class, 0 for excluded classes."""

    def __init__(
        self, counts: Sequence[str], sizes: Mapping[int, np.ndarray], n_neighbors: int
    ):
        self.counts = counts
        self.sizes = sizes
        self.neighbors = n_neighbors

    def _classes(self, column_idx: int) -> list[tuple[int, int]]:
        """Return ``(label, k)`` for each included class of a feature."""
        return [
            (label, min(self.neighbors, size - 1))
            for label, size in enumerate(self.sizes[column_idx].tolist())
            if size
        ]

    def edge_neighborhoods(self, boundary_cells: pa.Table) -> pa.Table:
        """Return the neighborhood of each edge cell of one feature, replicated to every slice that it overlaps."""
        boundary_cells, column_idx = (
            boundary_cells.sort_by("value"),
            boundary_cells[COLUMN_INDEX][0].as_py(),
        )
        slices, labels, values, n, depth = (
            to_numpy(boundary_cells[name])
            for name in (SLICE_COL, "label", "value", "n", "depth")
        )
        low = values.copy()
        high = values.copy()
        is_edge = np.zeros(len(values), bool)
        for label, k in self._classes(column_idx):
            class_idx = np.flatnonzero(labels == label)
            query_idx = np.flatnonzero(
                (n[class_idx] <= k) & (depth[class_idx] <= self.neighbors)
            )
            low[class_idx[query_idx]], high[class_idx[query_idx]] = _find_knn_intervals(
                values[class_idx], n[class_idx], query_idx, k
            )
            is_edge[class_idx[query_idx]] = True

        slice_ids, starts = np.unique(slices, return_index=True)
        edge_idx = np.flatnonzero(is_edge)
        first, last = (
            np.maximum(np.searchsorted(values[starts], bound[edge_idx], "right") - 1, 0)
            for bound in (low, high)
        )
        n_overlaps = last - first + 1
        overlap_idx = np.arange(n_overlaps.sum()) - np.repeat(
            n_overlaps.cumsum() - n_overlaps - first, n_overlaps
        )
        edge_idx = np.repeat(edge_idx, n_overlaps)
        return pa.table(
            {
                COLUMN_INDEX: np.full(len(edge_idx), column_idx, np.int32),
                SLICE_COL: slice_ids[overlap_idx],
                "label": labels[edge_idx].astype(np.int64),
                "value": values[edge_idx],
                "n": n[edge_idx],
                "low": low[edge_idx],
                "high": high[edge_idx],
            }
        )

    def scan_slice(self, cells: pa.Table, edges: pa.Table | None = None) -> pa.Table:
        """Sum psi(m) over rows computable within one slice, and compute its partial neighbor counts for ``edges``."""
        cells, column_idx = cells.sort_by("value"), cells[COLUMN_INDEX][0].as_py()
        margin = 0 if cells[SLICE_COL][0].as_py() == UNSLICED else self.neighbors
        values = to_numpy(cells["value"])
        counts = (
            np.array([to_numpy(cells[name]) for name in self.counts])
            * (self.sizes[column_idx] > 0)[:, None]
        )
        total_counts = counts.sum(axis=0)
        psi_sum = 0.0
        partials = []
        for label, k in self._classes(column_idx):
            class_idx = np.flatnonzero(counts[label])
            n = counts[label, class_idx]
            # If more than k same-class rows share a value, so does the k-th neighbor, and the mean has a closed form.
            is_dense = n > k
            psi_sum += n[is_dense] @ (
                _digamma(k)
                - _digamma(n[is_dense])
                + _digamma(total_counts[class_idx[is_dense]])
            )
            query_idx = np.flatnonzero(~is_dense)
            query_idx = query_idx[
                (query_idx >= margin) & (query_idx < len(class_idx) - margin)
            ]
            if len(query_idx):
                neighbor_counts = _count_in_intervals(
                    values,
                    total_counts,
                    counts[label],
                    *_find_knn_intervals(values[class_idx], n, query_idx, k),
                )
                psi_sum += n[query_idx] @ _expected_digamma(k, *neighbor_counts)
            if edges is not None and len(
                class_edges := edges.filter(to_numpy(edges["label"]) == label)
            ):
                neighbor_counts = _count_in_intervals(
                    values,
                    total_counts,
                    counts[label],
                    to_numpy(class_edges["low"]),
                    to_numpy(class_edges["high"]),
                )
                partials.append(
                    _build_partial_result(
                        column_idx,
                        label,
                        to_numpy(class_edges["value"]),
                        to_numpy(class_edges["n"]),
                        0.0,
                        neighbor_counts,
                    )
                )
        zeros = np.zeros(1, np.int64)
        return pa.concat_tables(
            [
                *partials,
                _build_partial_result(
                    column_idx,
                    -1,
                    np.zeros(1),
                    zeros,
                    psi_sum,
                    [zeros] * len(_NEIGHBOR_COUNT_COLUMNS),
                ),
            ]
        )

    def finish(self, partials: pa.Table) -> pa.Table:
        """Merge one feature's per-slice partial results into its mutual information estimate."""
        column_idx = partials[COLUMN_INDEX][0].as_py()
        class_sizes = self.sizes[column_idx]
        edges = partials.group_by(["label", "value", "n"], use_threads=False).aggregate(
            [(c, "sum") for c in _NEIGHBOR_COUNT_COLUMNS]
        )
        edges = edges.sort_by("value")
        term_sum = -np.sort(to_numpy(partials["settled"])).sum()
        for label, k in self._classes(column_idx):
            class_edges = edges.filter(to_numpy(edges["label"]) == label)
            term_sum -= to_numpy(class_edges["n"]) @ _expected_digamma(
                k, *(to_numpy(class_edges[f"{c}_sum"]) for c in _NEIGHBOR_COUNT_COLUMNS)
            )
            term_sum += class_sizes[label] * (
                _digamma(k) - _digamma(class_sizes[label])
            )
        n_rows = int(class_sizes.sum())
        mi = max(0.0, float(_digamma(n_rows) + term_sum / n_rows)) if n_rows else None
        return pa.table(
            {
                COLUMN_INDEX: pa.array([column_idx], pa.int32()),
                "n_rows": [n_rows],
                "mi": pa.array([mi], pa.float64()),
            }
        )


def _build_partial_result(
    column_idx: int,
    label: int,
    values: np.ndarray,
    n: np.ndarray,
    psi_sum: float,
    neighbor_counts: Sequence[np.ndarray],
) -> pa.Table:
    size = len(values)
    return pa.table(
        {
            COLUMN_INDEX: np.full(size, column_idx, np.int32),
            "label": np.full(size, label, np.int64),
            "value": values,
            "n": n,
            "settled": np.full(size, psi_sum, np.float64),
            **dict(zip(_NEIGHBOR_COUNT_COLUMNS, neighbor_counts)),
        }
    )


def _find_knn_intervals(
    values: np.ndarray, n: np.ndarray, query_idx: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the interval centered on each query cell that extends to its k-th nearest same-class row."""
    candidate_idx = query_idx[:, None] + np.r_[-k:0, 1 : k + 1]
    in_bounds = (candidate_idx >= 0) & (candidate_idx < len(values))
    candidate_idx = np.where(in_bounds, candidate_idx, 0)
    order = np.where(
        in_bounds, np.abs(values[candidate_idx] - values[query_idx, None]), np.inf
    ).argsort(axis=1, kind="stable")
    candidate_idx = np.take_along_axis(candidate_idx, order, axis=1)
    cumulative_counts = n[query_idx, None] - 1 + n[candidate_idx].cumsum(axis=1)
    kth_neighbor = values[
        candidate_idx[
            np.arange(len(query_idx)), (cumulative_counts >= k).argmax(axis=1)
        ]
    ]
    opposite_bound = 2 * values[query_idx] - kth_neighbor
    return np.minimum(kth_neighbor, opposite_bound), np.maximum(
        kth_neighbor, opposite_bound
    )


def _count_in_intervals(
    values: np.ndarray,
    total_counts: np.ndarray,
    class_counts: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> list[np.ndarray]:
    """Count a slice's rows strictly inside each interval and on its bounds, in ``_NEIGHBOR_COUNT_COLUMNS`` order."""
    low_left, low_right, high_left, high_right = (
        np.searchsorted(values, bound, side)
        for bound in (low, high)
        for side in ("left", "right")
    )
    prefix_sums = [np.r_[0, counts.cumsum()] for counts in (total_counts, class_counts)]
    inside = [sums[high_left] - sums[low_right] for sums in prefix_sums]
    return inside + [
        sums[high_right] - sums[low_left] - n_inside
        for sums, n_inside in zip(prefix_sums, inside)
    ]


def _expected_digamma(
    k: int,
    inside: np.ndarray,
    inside_same: np.ndarray,
    tied: np.ndarray,
    tied_same: np.ndarray,
) -> np.ndarray:
    """Compute the expected value of psi(m) when ties on the boundary are broken at random.

    The k-th neighbor has rank ``tie_rank`` among the tied same-class rows, and the number of tied other-class rows
    preceding it is negative hypergeometric. The sum over its support uses the trapezoidal rule, with a step size
    that is a small fixed fraction of that number, so the error is about 1e-6 regardless of the number of ties.
    """
    tie_rank = np.clip(k - (inside_same - 1), 1, tied_same).astype(np.float64)
    min_m = inside + tie_rank - 1
    tied_other = (tied - tied_same).astype(np.float64)
    # Weights are probabilities relative to P(n_before = 0). Both endpoints get full weight, as in a discrete sum.
    n_before = np.zeros(len(inside))
    weight = np.ones(len(inside))
    psi = _digamma(min_m)
    weighted_sum = psi / 2
    total_weight = weight / 2
    active = np.flatnonzero(tied_other)
    while len(active):
        step = np.minimum(
            1 + np.floor(n_before[active] * _STEP_FRACTION),
            tied_other[active] - n_before[active],
        )
        remaining = tied_other[active] - n_before[active] - (step - 1) / 2
        next_weight = weight[active] * np.exp(
            -step * np.log1p((tied_same[active] - tie_rank[active]) / remaining)
        )
        for rank in range(1, k):
            next_weight *= np.where(
                rank < tie_rank[active], 1 + step / (n_before[active] + rank), 1.0
            )
        next_psi = _digamma(min_m[active] + n_before[active] + step)
        weighted_sum[active] += (
            step * (weight[active] * psi[active] + next_weight * next_psi) / 2
        )
        total_weight[active] += step * (weight[active] + next_weight) / 2
        n_before[active], weight[active], psi[active] = (
            n_before[active] + step,
            next_weight,
            next_psi,
        )
        active = active[
            next_weight * (tied_other[active] - n_before[active])
            > np.finfo(float).eps * total_weight[active]
        ]
    return (weighted_sum + weight * psi / 2) / (total_weight + weight / 2)


def _digamma(x: np.ndarray | float) -> np.ndarray:
    """Compute digamma for x >= 1 using the asymptotic series at x + 10 and the recurrence relation."""
    x = np.asarray(x, np.float64)
    shifted = x + 10
    inverse_square = 1 / (x + 10) ** 2
    series = inverse_square * (
        1 / 12
        - inverse_square * (1 / 120 - inverse_square * (1 / 252 - inverse_square / 240))
    )
    return (
        np.log(shifted)
        - 0.5 / shifted
        - series
        - sum(1 / (x + step) for step in range(10))
    )
