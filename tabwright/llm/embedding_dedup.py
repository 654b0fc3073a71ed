"""Near-duplicate embedding detection using an epsilon grid order join (Böhm et al., "Epsilon Grid Order", 2001).

For unit vectors, a cosine similarity of at least t implies a distance of at most epsilon = sqrt(2 - 2t), and an
orthogonal projection never increases a distance. Vectors are therefore sorted by their cell in a grid of width
epsilon over the top principal axes. Two intervals of the sorted sequence are pruned if their bounding boxes are more
than epsilon apart. The remaining interval pairs are split recursively.

Spark runs the top levels of the recursion as joins of interval tables, down to blocks that fit in a task. Tasks
continue within each block pair and return neighbor counts and spanning edges instead of all matching pairs. The
result is exact; pruning efficiency depends on how much of the variance the top axes explain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.arrays import (
    changes,
    flatten_values,
    union_components,
    get_list_offsets,
    offsets_to_run_ids,
    find_run_offsets,
    to_list_array,
)
from tabwright.llm.components import connected_components, add_component_min
from tabwright.llm.frames import column, digest, add_computed_columns, left_join_results
from tabwright.llm.scratch import ScratchStorage
from tabwright.operators.tasks import to_numpy
from tabwright.sources.workspace import checkpoint

_BLOCK_VALUES = 1 << 18
_LEAF_ROWS = 256
_SPLIT_BITS = 4
# Maximum number of dimensions used to fit the principal axes. This affects only pruning, not correctness.
_FITTED_COORDINATES = 1024
_ROUNDING_TOLERANCE = 1e-9
_PAYLOAD_COLUMNS = ("node", "weight", "position", "unit")


def _normalize_vectors(vectors: pa.ListArray) -> list[pa.ListArray]:
    values = flatten_values(vectors)
    offsets = get_list_offsets(vectors)
    row_ids = offsets_to_run_ids(offsets)
    values = values / np.maximum.reduceat(np.abs(values), offsets[:-1])[row_ids]
    return [
        to_list_array(
            values / np.sqrt(np.add.reduceat(values * values, offsets[:-1]))[row_ids],
            offsets,
        )
    ]


def _pad_or_truncate(vectors: pa.ListArray, n_dims: int) -> np.ndarray:
    """Return the vectors as a matrix, truncated or zero-padded to ``n_dims`` columns."""
    offsets = get_list_offsets(vectors)
    indices = offsets[:-1, None] + np.arange(n_dims)
    return flatten_values(vectors).take(indices, mode="clip") * (
        indices < offsets[1:, None]
    )


def _compute_principal_axes(
    points: DataFrame, n_points: int, n_dims: int, n_axes: int
) -> np.ndarray:
    """Return the top principal axes of all points as orthonormal columns."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_dims + 1, n_dims))
        for batch in batches:
            matrix = _pad_or_truncate(batch[0], n_dims)
            totals += np.vstack([matrix.T @ matrix, matrix.sum(axis=0)])
        yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.ravel()})

    totals = (
        points.select("unit")
        .mapInArrow(compute_moments, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    means = (
        to_numpy(totals.toArrow().sort_by("cell")[1]).reshape(n_dims + 1, n_dims)
        / n_points
    )
    return np.linalg.eigh(means[:-1] - np.outer(means[-1], means[-1])).eigenvectors[
        :, : -n_axes - 1 : -1
    ]


def _blocks(
    points: DataFrame, axes: np.ndarray, epsilon: float, block_rows: int
) -> DataFrame:
    """Sort by ``family`` and grid cell, then pack consecutive points of a family into one row with a bounding box."""

    def project(unit_vectors: pa.ListArray) -> list[pa.ListArray]:
        positions = _pad_or_truncate(unit_vectors, len(axes)) @ axes
        return [
            to_list_array(
                positions.ravel(), np.arange(len(unit_vectors) + 1) * axes.shape[1]
            )
        ]

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_blocks = 0
        for batch in batches:
            offsets = find_run_offsets(
                changes(to_numpy(batch["family"]), np.arange(len(batch)) // block_rows)
            )
            starts, positions = offsets[:-1], flatten_values(batch["position"]).reshape(
                len(batch), -1
            )
            low, high = (
                list(ufunc.reduceat(positions, starts))
                for ufunc in (np.minimum, np.maximum)
            )
            payload = {
                name: to_list_array(batch[name], offsets) for name in _PAYLOAD_COLUMNS
            }
            partition_ids = np.full(len(starts), TaskContext.get().partitionId())
            block_numbers = n_blocks + np.arange(len(starts))
            n_blocks += len(starts)
            box = {
                "family": batch["family"].take(starts),
                "part": partition_ids,
                "number": block_numbers,
                "low": low,
                "high": high,
            }
            yield pa.record_batch(box | payload)

    projected = add_computed_columns(
        points, F.col("unit"), project, "position array<double>"
    )
    projected = projected.withColumn(
        "cell", F.transform("position", lambda x: F.floor(x / epsilon))
    )
    sort_cols = "family", "cell", "position", "node"
    schema = (
        "family binary, part long, number long, low array<double>, high array<double>, "
        "node array<long>, weight array<long>, position array<array<double>>, unit array<array<double>>"
    )
    return (
        projected.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("cell")
        .mapInArrow(pack_blocks, schema)
    )


def _find_candidate_block_pairs(
    scratch: ScratchStorage, boxes: DataFrame, n_bits: int, n_axes: int, epsilon: float
) -> DataFrame:
    """Return the block pairs ``a <= b`` that may contain a match. Blocks with the same id prefix form an interval."""
    box_aggs = [
        F.array(*(agg_func(F.col(name)[axis]) for axis in range(n_axes))).alias(name)
        for name, agg_func in (("low", F.min), ("high", F.max))
    ]
    squared_gaps = (
        f"pow(greatest(low_a[{i}] - high_b[{i}], low_b[{i}] - high_a[{i}], 0), 2)"
        for i in range(n_axes)
    )
    is_candidate = f"a <= b AND {' + '.join(squared_gaps)} <= {epsilon**2}D"
    pairs = boxes.selectExpr("family", "0L AS a", "0L AS b").distinct()
    for shift in reversed(range(0, n_bits, _SPLIT_BITS)):
        intervals = boxes.groupBy(
            "family", F.shiftright("block", shift).alias("part")
        ).agg(*box_aggs)
        intervals = intervals.withColumn("whole", F.shiftright("part", _SPLIT_BITS))
        for side in "ab":
            subintervals = intervals.toDF(
                "family", side, f"low_{side}", f"high_{side}", "whole"
            )
            pairs = (
                pairs.withColumnRenamed(side, "whole")
                .join(subintervals, ["family", "whole"])
                .drop("whole")
            )
        pairs = scratch.store(pairs.filter(is_candidate).select("family", "a", "b"))
    return pairs


def find_close_intervals(
    left: np.ndarray, right: np.ndarray, a: slice, b: slice, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Yield the leaf interval pairs of ``left[a]`` and ``right[b]`` whose bounding boxes are within ``epsilon``."""
    if left is right and a.start >= b.stop - 1:
        return
    gaps = np.maximum(
        left[a].min(axis=0) - right[b].max(axis=0),
        right[b].min(axis=0) - left[a].max(axis=0),
    )
    if np.linalg.norm(gaps.clip(min=0)) > epsilon:
        return
    longer = max(a, b, key=lambda interval: interval.stop - interval.start)
    if longer.stop - longer.start <= _LEAF_ROWS:
        yield a, b
        return
    middle = (longer.start + longer.stop) // 2
    for half in (slice(longer.start, middle), slice(middle, longer.stop)):
        yield from find_close_intervals(
            left, right, *((half, b) if longer is a else (a, half)), epsilon
        )


def _join_blocks(
    pair: pa.RecordBatch, threshold: float, epsilon: float
) -> pa.RecordBatch:
    """Return the weighted neighbor count and smallest connected node id for each matched point in a block pair."""
    nodes, weights = (
        [flatten_values(pair[f"{name}_{side}"]) for side in "ab"]
        for name in ("node", "weight")
    )
    (left, right), unit_vectors = (
        [
            flatten_values(pair[f"{name}_{side}"].flatten()).reshape(
                len(side_nodes), -1
            )
            for side, side_nodes in zip("ab", nodes)
        ]
        for name in ("position", "unit")
    )
    right = left if nodes[0][0] == nodes[1][0] else right
    node_ids, inverse = np.unique(np.concatenate(nodes), return_inverse=True)
    left_indices, right_indices = np.split(inverse, [len(left)])
    labels = np.arange(len(node_ids))
    n_links = np.zeros(len(node_ids), np.int64)
    for a, b in find_close_intervals(
        left, right, slice(0, len(left)), slice(0, len(right)), epsilon
    ):
        is_match = unit_vectors[0][a] @ unit_vectors[1][b].T >= threshold
        is_match = (
            np.triu(is_match, a.start - b.start + 1) if left is right else is_match
        )
        if is_match.any():
            n_links[left_indices[a]] += is_match @ weights[1][b]
            n_links[right_indices[b]] += weights[0][a] @ is_match
            rows, columns = np.nonzero(is_match)
            union_components(labels, left_indices[a][rows], right_indices[b][columns])
    return pa.record_batch(
        {"a": node_ids[labels], "b": node_ids, "n_links": n_links}
    ).filter(n_links > 0)


def _find_similarity_edges(
    scratch: ScratchStorage,
    points: DataFrame,
    threshold: float,
    n_axes: int,
    block_rows: int,
) -> DataFrame:
    schema = "a long, b long, n_links long"
    n_points, max_dims = points.agg(F.count("*"), F.max(F.size("unit"))).first()
    if not n_points:
        return points.selectExpr("node AS a", "node AS b", "weight AS n_links")
    epsilon = math.sqrt(2 - 2 * threshold + _ROUNDING_TOLERANCE)
    axes = _compute_principal_axes(
        points, n_points, min(max_dims, _FITTED_COORDINATES), n_axes
    )
    rows_per_block = min(block_rows, math.ceil(_BLOCK_VALUES / max_dims))
    blocks = scratch.store(
        _blocks(
            points.select("family", "node", "weight", "unit"),
            axes,
            epsilon,
            rows_per_block,
        )
    )
    partition_bits, number_bits = (
        n.bit_length() for n in blocks.agg(F.max("part"), F.max("number")).first()
    )
    blocks = blocks.withColumn(
        "block", F.shiftleft("part", number_bits) + F.col("number")
    )

    pairs = _find_candidate_block_pairs(
        scratch, blocks, max(partition_bits + number_bits, 1), axes.shape[1], epsilon
    ).drop("family")
    for side in "ab":
        payload = blocks.select("block", *_PAYLOAD_COLUMNS).toDF(
            side, *(f"{name}_{side}" for name in _PAYLOAD_COLUMNS)
        )
        pairs = pairs.join(payload, side)

    def join_block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _join_blocks(batch[i : i + 1], threshold, epsilon)
            for batch in batches
            for i in range(len(batch))
        )

    return scratch.store(pairs.mapInArrow(join_block_pairs, schema))


def cluster_embeddings(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    *,
    threshold: float = 0.93,
    n_axes: int = 8,
    block_rows: int = 2048,
) -> DataFrame:
    """Cluster rows with the same label whose cosine similarity, in double precision, is at least ``threshold``.

    Adds ``n_links`` (the number of other rows matched directly), ``component_id`` (the smallest id in the connected
    component) and ``kept`` (whether the row has that id). With ``label_col=None``, all rows are compared.

    A row matches nothing if its label is null, or if its vector is null, empty, all zeros or contains a null or
    non-finite value. Vectors of different lengths never match. Duplicate rows match each other like any identical
    vectors and get the same result. A null id sorts last and is kept only if its component has no other ids. Empty
    input produces empty output, and existing columns with the same names as the added ones are replaced.
    """
    vector = column(vector_col).cast("array<double>")
    row_id = column(id_col).cast("long")
    label = F.lit("") if label_col is None else column(label_col).cast("string")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = F.coalesce(
        label.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0), F.lit(False)
    )
    # Collapse exact duplicates into one weighted point. Two seeds give a 128-bit key; invalid rows are salted with
    # their id to avoid skew.
    dedup_key = F.array(
        *(
            F.xxhash64(F.lit(seed), is_valid, label, vector, F.when(~is_valid, row_id))
            for seed in (0, 1)
        )
    )
    blocking_key = digest(F.concat_ws(":", F.size(vector), label))

    valid_rows = (
        vectors.filter(is_valid)
        .select(dedup_key, blocking_key, vector, row_id)
        .toDF("copy", "family", "vector", "id")
    )
    aggs = (
        F.first("vector").alias("unit"),
        F.count("*").alias("weight"),
        F.min("id").alias("id"),
    )
    points = valid_rows.groupBy("copy", "family").agg(*aggs)
    with ScratchStorage(vectors.sparkSession) as scratch:
        points = scratch.store_numbered(
            add_computed_columns(
                points, F.col("unit"), _normalize_vectors, "unit array<double>"
            )
        )
        edges = _find_similarity_edges(scratch, points, threshold, n_axes, block_rows)
        clusters = add_component_min(
            scratch, points, connected_components(scratch, edges), "id"
        )
        counts = edges.groupBy(F.col("b").alias("node")).agg(
            F.sum("n_links").alias("n_links")
        )
        n_links = F.expr("coalesce(n_links, 0) + weight - 1 AS n_links")
        results = checkpoint(
            clusters.join(counts, "node", "left").select("copy", n_links, "smallest")
        )

    def build_columns(result: Column) -> dict[str, Column]:
        component_id = F.coalesce(result["smallest"], row_id)
        n_links = F.coalesce(result["n_links"], F.lit(0))
        return {
            "n_links": n_links,
            "component_id": component_id,
            "kept": component_id.eqNullSafe(row_id),
        }

    return left_join_results(vectors, {"copy": dedup_key}, results, build_columns)
