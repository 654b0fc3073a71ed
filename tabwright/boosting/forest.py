"""Decision trees stored as nodes keyed by ID, with vectorized routing of row batches.

The root is node 1, and node n has children 2n (left) and 2n+1 (right). A row goes left if its value is at most
the node's split value. It goes right if its value is missing, the feature is unknown or there is no split value.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np

from tabwright.operators.tasks import register_module_by_value

ROOT_NODE_ID = 1

# Row indices within a batch.
RowSelector = slice | np.ndarray
ALL_ROWS = slice(None)

# Takes a feature, a split value and a row selector, and returns a mask of the rows that go left.
SplitPredicate = Callable[[str, float, RowSelector], np.ndarray]

_LEVELS_PER_STEP = 3

register_module_by_value(__name__)


class Node(NamedTuple):
    """A tree node. ``log_odds`` is its output before the learning rate. The last three fields are None in a leaf."""

    n_rows: int | None = None
    weight: float | None = None
    log_odds: float = 0.0
    feature: str | None = None
    split_value: float | None = None
    gain: float | None = None


class Tree:
    """A binary decision tree. A node missing either child is a leaf. A rootless tree has no leaves and outputs 0."""

    def __init__(self, nodes: Mapping[int, Node]):
        self.nodes = dict(nodes)
        self.leaves = self._leaves_below(ROOT_NODE_ID) if ROOT_NODE_ID in nodes else []

    def _is_split(self, node_id: int) -> bool:
        return 2 * node_id in self.nodes and 2 * node_id + 1 in self.nodes

    def _leaves_below(self, node_id: int) -> list[int]:
        if not self._is_split(node_id):
            return [node_id]
        return self._leaves_below(2 * node_id) + self._leaves_below(2 * node_id + 1)

    def route(self, goes_left: SplitPredicate, n_rows: int) -> np.ndarray:
        """Return each row's index into ``leaves``, in time proportional to the tree height."""
        leaf_indices = iter(
            np.arange(len(self.leaves), dtype=np.min_scalar_type(len(self.leaves)))
        )
        return self._reached(ROOT_NODE_ID, goes_left, ALL_ROWS, n_rows, leaf_indices)

    # Recurse through methods: a recursive nested function creates a reference cycle, which would keep every
    # batch in memory until a full garbage collection.
    def _reached(
        self,
        node_id: int,
        goes_left: SplitPredicate,
        rows: RowSelector,
        n_rows: int,
        leaf_indices: Iterator[int],
    ) -> np.ndarray:
        frontier = []
        frontier_indices = np.broadcast_to(
            self._descend(node_id, goes_left, rows, _LEVELS_PER_STEP, frontier), n_rows
        )
        if not any(map(self._is_split, frontier)):
            return frontier_indices + [next(leaf_indices) for _ in frontier][0]
        leaves = np.empty(n_rows, np.intp)
        for i, subtree_id in enumerate(frontier):
            local_indices = np.flatnonzero(frontier_indices == i)
            subtree_rows = (
                local_indices if isinstance(rows, slice) else rows[local_indices]
            )
            leaves[local_indices] = self._reached(
                subtree_id, goes_left, subtree_rows, len(local_indices), leaf_indices
            )
        return leaves

    def _descend(
        self,
        node_id: int,
        goes_left: SplitPredicate,
        rows: RowSelector,
        n_levels: int,
        frontier: list[int],
    ) -> np.ndarray:
        """Descend up to ``n_levels``, append the end nodes to ``frontier`` and return each row's index into it.

        Every split is evaluated on all rows and selects between the results of its two subtrees. Over a few
        levels, this branchless byte arithmetic is several times faster than partitioning the rows at each node.
        """
        if not (n_levels and self._is_split(node_id)):
            frontier.append(node_id)
            return np.uint8(len(frontier) - 1)
        node = self.nodes[node_id]
        left, right = [
            self._descend(2 * node_id + side, goes_left, rows, n_levels - 1, frontier)
            for side in (0, 1)
        ]
        if (
            node.feature is None
            or node.split_value is None
            or math.isnan(node.split_value)
        ):
            return right
        return right - goes_left(node.feature, node.split_value, rows) * (right - left)

    def leaf_values(self) -> np.ndarray:
        return np.array([self.nodes[leaf].log_odds for leaf in self.leaves])

    def output(self, goes_left: SplitPredicate, n_rows: int) -> np.ndarray:
        """Return the ``log_odds`` of each row's leaf."""
        return (
            self.leaf_values().take(self.route(goes_left, n_rows))
            if self.leaves
            else np.zeros(n_rows)
        )


class Forest(NamedTuple):
    """Trees in ascending ``tree_no`` order. A row's margin is the learning rate times the sum of the tree outputs."""

    trees: Mapping[int, Tree]
    learning_rate: float

    @property
    def features(self) -> set[str]:
        return {
            node.feature for tree in self.trees.values() for node in tree.nodes.values()
        } - {None}

    def margin(self, goes_left: SplitPredicate, n_rows: int) -> np.ndarray:
        total = np.zeros(n_rows)
        for tree in self.trees.values():
            total += tree.output(goes_left, n_rows)
        return self.learning_rate * total


def probability(margin: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margin))
