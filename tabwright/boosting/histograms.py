"""Bounded-size gradient histograms: tasks emit one row per bucket, and Spark aggregates the rows.

A *probe* is a histogram query for one feature, node and value range. The request fixes the bucket count for each
range, so all tasks use the same boundaries. Each bucket records its minimum, maximum and exact sums, so it can be
refined by a narrower probe.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabwright.boosting.blocks import (
    FeatureBlock,
    block_rows,
    limit_arrow_batch_size,
    vector,
)
from tabwright.boosting.forest import Tree
from tabwright.operators.reshape import aggregate
from tabwright.operators.tasks import register_module_by_value, to_numpy

# Column indices of every sums array: gradient, weight (Hessian) and row count.
G, H, N = range(3)
# The values to sum for each of those columns. None counts each row as 1.
BucketWeights = Sequence[np.ndarray | None]

# Sentinel bucket count that requests one bucket per distinct value.
EXACT_RESOLUTION = 0
# With fewer buckets, a probe would barely narrow its range.
MIN_BUCKETS = 8
# Aggregating large histograms costs more than an extra pass, so only this fraction of the budget is used to give
# probes more than the default number of buckets.
_DEFAULT_BUCKETS = 256
_SPARE_BUDGET_FRACTION = 1 / 8

_ROW_SCHEMA = "model long, probe long, bucket long, low double, high double, g double, h double, n double"
_MERGE_AGGREGATES = {
    "low": "min(low)",
    "high": "max(high)",
    "g": "sum(g)",
    "h": "sum(h)",
    "n": "sum(n)",
}

register_module_by_value(__name__)


class FeatureRange(NamedTuple):
    """A feature's minimum and maximum, and an upper bound on its distinct count."""

    low: float = 0.0
    high: float = 0.0
    most_values: int = 0


class Probes(NamedTuple):
    """Parallel arrays, sorted by feature, node and value. ``feature`` and ``node`` are indices into a request."""

    feature: np.ndarray
    node: np.ndarray
    low: np.ndarray
    high: np.ndarray
    n_buckets: np.ndarray


class HistogramRequest(NamedTuple):
    """The histograms to compute for one model in a pass, covering selected leaves (``nodes``) of its current tree."""

    tree: Tree
    nodes: Sequence[int]
    features: Sequence[str]
    probes: Probes


class Histogram(NamedTuple):
    """Buckets sorted by probe and value, plus per-node ``totals`` that include rows with missing values."""

    probe: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray
    totals: np.ndarray


def compute_feature_ranges(
    blocks_df: DataFrame, features: Sequence[str]
) -> dict[str, FeatureRange]:
    levels_df = blocks_df.selectExpr("posexplode(levels) AS (feature, own)").filter(
        "size(own) > 0"
    )
    ranges_df = aggregate(
        levels_df,
        ["feature"],
        {"low": "min(own[0])", "high": "max(array_max(own))", "n": "sum(size(own))"},
    )
    return dict.fromkeys(features, FeatureRange()) | {
        features[i]: FeatureRange(*stats) for i, *stats in ranges_df.collect()
    }


def allocate_buckets(max_distinct: np.ndarray, budget: int) -> np.ndarray:
    """Choose each probe's bucket count from its cardinality bound, allowing about ``budget`` non-empty buckets."""
    default_cap = min(_DEFAULT_BUCKETS, _compute_bucket_cap(max_distinct, budget))
    cap = max(
        MIN_BUCKETS,
        default_cap,
        _compute_bucket_cap(max_distinct, budget * _SPARE_BUDGET_FRACTION),
    )
    return np.where(max_distinct <= cap, EXACT_RESOLUTION, cap)


def gather(
    samples: DataFrame, requests: Mapping[int, HistogramRequest]
) -> dict[int, Histogram]:
    """Compute all requested histograms in one aggregation over blocks with ``model``, ``g`` and ``h`` columns."""

    def build_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in block_rows(batches):
            if request := requests.get(model := row["model"].as_py()):
                yield _build_block_histogram(
                    model,
                    request,
                    FeatureBlock.of(row, request.features),
                    vector(row["g"]),
                    vector(row["h"]),
                )

    partials_df = samples.mapInArrow(build_partial_histograms, _ROW_SCHEMA)
    with limit_arrow_batch_size(samples.sparkSession):
        merged = aggregate(
            partials_df, ["model", "probe", "bucket"], _MERGE_AGGREGATES
        ).toArrow()
    model, probe, low, high, *sums = (
        to_numpy(merged[name]) for name in ("model", "probe", *_MERGE_AGGREGATES)
    )
    order, sums = np.lexsort((low, probe)), np.column_stack(sums)

    def extract_histogram(indices: np.ndarray, n_nodes: int) -> Histogram:
        bucket_rows = indices[probe[indices] >= 0]
        node_rows = indices[probe[indices] < 0]
        totals = np.zeros((n_nodes, 3))
        totals[~probe[node_rows]] = sums[node_rows]
        return Histogram(
            probe[bucket_rows],
            low[bucket_rows],
            high[bucket_rows],
            sums.take(bucket_rows, axis=0),
            totals,
        )

    return {
        m: extract_histogram(order[model[order] == m], len(request.nodes))
        for m, request in requests.items()
    }


def _compute_bucket_cap(sizes: np.ndarray, budget: float) -> int:
    """Return the per-probe bucket cap that fits the budget when smaller probes keep all their buckets."""
    sizes = np.sort(sizes)
    return int(
        ((budget - sizes.cumsum() + sizes) / np.arange(len(sizes), 0, -1)).max(
            initial=0
        )
    )


def _build_block_histogram(
    model: int,
    request: HistogramRequest,
    block: FeatureBlock,
    g: np.ndarray,
    h: np.ndarray,
) -> pa.RecordBatch:
    """Return one row per non-empty bucket in the block. The totals for node i are emitted as probe ``~i``."""
    probes = request.probes
    n_nodes = len(request.nodes)
    index_by_node_id = {node_id: i for i, node_id in enumerate(request.nodes)}
    leaf_to_node = np.array(
        [index_by_node_id.get(leaf, n_nodes) for leaf in request.tree.leaves]
    )
    node = leaf_to_node.take(request.tree.route(block.goes_left, block.n_rows))

    weights = g, h, None
    if block.derived:
        # Rows in the same node and group share all derived values, so pre-aggregate once for all derived features.
        n_groups = int(block.groups.max(initial=0)) + 1
        agg_keys, agg_sums = _sum_cells(
            node * n_groups + block.groups, weights, (n_nodes + 1) * n_groups
        )
        (agg_node, agg_group), agg_weights = (
            np.divmod(agg_keys, n_groups),
            agg_sums.T.copy(),
        )

    partials = [
        (
            ~np.arange(n_nodes),
            np.zeros(n_nodes),
            _sum_by_index(node, weights, n_nodes + 1)[:n_nodes],
        )
    ]
    offsets = np.searchsorted(probes.feature, np.arange(len(request.features) + 1))
    for feature, start, stop in zip(request.features, offsets, offsets[1:]):
        if start == stop:
            continue
        # A cell is a (node, code) pair, indexed so that each probe covers a contiguous range of cells.
        levels = block.levels[feature]
        width = len(block.levels[feature]) + 1
        starts = probes.node[start:stop] * width + levels.searchsorted(
            probes.low[start:stop], "left"
        )
        ends = probes.node[start:stop] * width + levels.searchsorted(
            probes.high[start:stop], "right"
        )
        codes = block.codes[feature]
        n_cells = (n_nodes + 1) * width
        if feature in block.derived:
            cells, sums = _sum_cells(
                agg_node * width + codes.take(agg_group), agg_weights, n_cells
            )
        else:
            cells, sums = _sum_cells(node * width + codes, weights, n_cells)
        probe = starts.searchsorted(cells, "right") - 1
        in_range = np.flatnonzero((probe >= 0) & (cells < ends[probe]))
        partials.append(
            (
                probe[in_range] + start,
                levels[cells[in_range] % width],
                sums.take(in_range, axis=0),
            )
        )

    probe, value, sums = (np.concatenate(field) for field in zip(*partials))
    bucket = np.concatenate(
        [
            np.zeros(n_nodes, np.int64),
            _assign_buckets(probes, probe[n_nodes:], value[n_nodes:]),
        ]
    )
    starts = np.flatnonzero(
        np.r_[True, (probe[1:] != probe[:-1]) | (bucket[1:] != bucket[:-1])]
    )
    keys = {
        "model": np.full(len(starts), model),
        "probe": probe[starts],
        "bucket": bucket[starts],
    }
    values = (
        value[starts],
        np.maximum.reduceat(value, starts),
        *np.add.reduceat(sums, starts).T,
    )
    return pa.record_batch(keys | dict(zip(_MERGE_AGGREGATES, values)))


def _assign_buckets(
    probes: Probes, probe: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Assign bucket IDs. Half the edges are evenly spaced by value and half by float64 rank, to handle long tails."""
    buckets = values.view(np.int64).copy()
    binned = np.flatnonzero(probes.n_buckets[probe] != EXACT_RESOLUTION)
    probe_indices = probe[binned]
    values = values[binned]
    low = probes.low[probe_indices]
    high = probes.high[probe_indices]
    steps = probes.n_buckets[probe_indices] // 2
    by_value = (
        (values / 2 - low / 2)
        / np.maximum(high / 2 - low / 2, np.finfo(float).tiny)
        * steps
    )
    by_rank = (_rank(values) - _rank(low)) // (
        (_rank(high) - _rank(low)) // steps.astype(np.uint64) + np.uint64(1)
    )
    buckets[binned] = by_value.astype(np.int64) + by_rank.astype(np.int64)
    return buckets


def _rank(values: np.ndarray) -> np.ndarray:
    """Return each value's rank among all representable float64 values."""
    bits = values.view(np.uint64)
    return np.where(values < 0, ~bits, bits | np.uint64(1 << 63))


def _sum_by_index(index: np.ndarray, weights: BucketWeights, size: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(index, weight, size) for weight in weights]
    ).astype(np.float64, copy=False)


def _sum_cells(
    cell: np.ndarray, weights: BucketWeights, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-empty cells in ascending order, with their sums."""
    if n_cells > 4 * len(cell):
        non_empty, cell = np.unique(cell, return_inverse=True)
        return non_empty, _sum_by_index(cell, weights, len(non_empty))
    sums = _sum_by_index(cell, weights, n_cells)
    non_empty = np.flatnonzero(sums[:, N])
    return non_empty, sums.take(non_empty, axis=0)
