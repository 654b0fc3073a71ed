from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwright.llm.components import connected_components
from tabwright.llm.embedding_dedup import find_close_intervals, cluster_embeddings
from tabwright.llm.scratch import ScratchStorage
from tabwright.sources.workspace import create_local_dataframe
from tests.llm import brute_force
from tests.support import collect_tuples

SCHEMA = "vec_id long, embedding array<double>, label int"


def direction(vector):
    if (
        not vector
        or any(x is None or not math.isfinite(x) for x in vector)
        or not any(vector)
    ):
        return None
    return np.array(vector) / math.hypot(*vector)


def expected_groups(rows, threshold):
    items = [(direction(vector), label) for _, vector, label in rows]

    def has_edge(a, b):
        is_comparable = (
            a[0] is not None and b[0] is not None and a[1] is not None and a[1] == b[1]
        )
        return is_comparable and len(a[0]) == len(b[0]) and a[0] @ b[0] >= threshold

    expected = Counter()
    for i, component in enumerate(brute_force.components(items, has_edge)):
        component_id = min(
            (rows[member][0] for member in component), key=brute_force.rank
        )
        n_links = sum(has_edge(items[i], items[j]) for j in component if j != i)
        expected[rows[i][0], n_links, component_id, component_id == rows[i][0]] += 1
    return expected


def make_edge_case_vectors():
    rng = np.random.default_rng(0)
    cluster = np.ones(6) + rng.normal(0, 0.25, (80, 6))
    chain = [
        [math.cos(angle), math.sin(angle), 0, 0, 0, 0]
        for angle in rng.permutation(15) * 0.3
    ]
    vectors = [
        *rng.normal(size=(250, 6)).tolist(),
        *cluster.tolist(),
        *[[1.0] * 6] * 30,
    ]
    labelled = [(vector, int(rng.integers(2))) for vector in vectors] + [
        (vector, 7) for vector in chain
    ]
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0],
        [1e200, 1e200],
        [1e-200] * 2,
    ]
    labelled += [(vector, 0) for vector in edge_cases * 2] + [([1.0] * 6, None)] * 2
    rows = [(5 * i - 9, vector, label) for i, (vector, label) in enumerate(labelled)]
    return [*rows, rows[3], (None, [1.0] * 6, 1), (None, [5.0], 9)]


@pytest.mark.parametrize("block_rows", [2048, 5])
def test_components_and_link_counts_match_brute_force(spark, block_rows):
    rows = make_edge_case_vectors()
    vectors_df = create_local_dataframe(spark, rows, SCHEMA).withColumns(
        {name: F.lit(1) for name in ("copy", "unit", "kept")}
    )
    result_df = cluster_embeddings(vectors_df, n_axes=3, block_rows=block_rows)
    assert result_df.columns == [
        "vec_id",
        "embedding",
        "label",
        "copy",
        "unit",
        "kept",
        "n_links",
        "component_id",
    ]
    assert Counter(
        collect_tuples(result_df.select("vec_id", "n_links", "component_id", "kept"))
    ) == expected_groups(rows, 0.93)


def test_compares_all_rows_without_label_column(spark):
    vectors_df = create_local_dataframe(
        spark, [(1, [1.0, 0.0], 1), (2, [3.0, 0.1], None), (3, [0.0, 1.0], 1)], SCHEMA
    )
    result_df = cluster_embeddings(vectors_df, label_col=None).select(
        "vec_id", "component_id"
    )
    assert collect_tuples(result_df, "vec_id") == [(1, 1), (2, 1), (3, 3)]


def test_empty_table(spark):
    assert cluster_embeddings(create_local_dataframe(spark, [], SCHEMA)).collect() == []


def test_distant_intervals_are_skipped():
    points = np.linspace(-1, 1, 4096)[:, None]
    pairs = list(
        find_close_intervals(points, points, slice(0, 4096), slice(0, 4096), 0.01)
    )
    assert (
        sorted({(b.start - a.start) // 256 for a, b in pairs}) == [0, 1]
        and len(pairs) == 31
    )


def test_long_path_and_star_graphs_each_form_one_component(spark):
    path = np.random.default_rng(1).permutation(300).tolist()
    edges = [
        *zip(path, path[1:]),
        *((n, n + 1) for n in range(1000, 1200)),
        *((5000, n) for n in range(2000, 2300)),
    ]
    with ScratchStorage(spark) as scratch:
        components_df = connected_components(
            scratch,
            create_local_dataframe(spark, [*edges, (7777, 7777)], "a long, b long"),
        )
        sizes_df = (
            components_df.groupBy("component")
            .agg(F.min("node").alias("first"), F.count("*"))
            .drop("component")
        )
        assert collect_tuples(sizes_df, "first") == [(0, 300), (1000, 201), (2000, 301)]
