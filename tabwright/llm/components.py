"""Connected components by repeated contraction (Bögeholz et al., "In-database connected component analysis", 2020).

Each iteration labels every node with the lowest-ordered node in its neighbourhood and merges nodes that share a label.
With a random ordering this shrinks any graph by a constant factor, so even a long chain needs few iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.scratch import ScratchStorage


def _normalize_edges(links: DataFrame) -> DataFrame:
    return (
        links.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _select_representatives(links: DataFrame, iteration: int) -> DataFrame:
    # Use each ordering twice, since a star graph takes two iterations to contract. The first orders by node id.
    seed = iteration // 2
    a, b = (
        f"named_struct('place', {f'xxhash64({endpoint}, {seed})' if seed else endpoint}, 'node', {endpoint})"
        for endpoint in "ab"
    )
    endpoints = links.selectExpr(
        "explode(array(a, b)) AS node", f"least({a}, {b}) AS first"
    )
    return endpoints.groupBy("node").agg(F.min("first")["node"].alias("component"))


def map_to_components(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its component id. Nodes without a component are left unchanged."""
    joined = df.join(
        components.select(
            F.col("node").alias(node_col), F.col("component").alias("_new")
        ),
        node_col,
        "left",
    )
    return joined.withColumn(node_col, F.coalesce("_new", node_col)).select(*df.columns)


def connected_components(scratch: ScratchStorage, links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node connected to another by an edge (``a``, ``b``) in ``links``.

    A component's id is the id of one of its nodes. Uses only built-in functions and collects nothing to the driver.
    """
    links = scratch.store(_normalize_edges(links))
    mappings = []
    while not links.isEmpty():
        mappings.append(scratch.store(_select_representatives(links, len(mappings))))
        links = scratch.store(
            _normalize_edges(
                map_to_components(
                    map_to_components(links, "a", mappings[-1]), "b", mappings[-1]
                )
            )
        )
    components = mappings.pop() if mappings else links.toDF("node", "component")
    for representatives in reversed(mappings):
        components = map_to_components(representatives, "component", components)
    return scratch.store(components) if mappings else components


def merge_components(
    scratch: ScratchStorage, components: DataFrame, links: DataFrame
) -> DataFrame:
    """Merge the components whose ids are connected by ``links``. An unassigned node counts as its own component."""
    merged = connected_components(scratch, links)
    if merged.isEmpty():
        return components
    return scratch.store(
        map_to_components(components, "component", merged).union(
            merged.join(components, "node", "left_anti")
        )
    )


def add_component_min(
    scratch: ScratchStorage, nodes: DataFrame, components: DataFrame, value_col: str
) -> DataFrame:
    """Add a ``smallest`` column with the minimum of ``value_col`` within each node's component."""
    members = components.join(nodes.select("node", value_col), "node")
    min_by_component = scratch.store(
        members.groupBy("component").agg(F.min(value_col).alias("smallest"))
    )
    min_by_node = components.join(min_by_component, "component").drop("component")
    return nodes.join(min_by_node, "node", "left").withColumn(
        "smallest", F.coalesce("smallest", value_col)
    )
