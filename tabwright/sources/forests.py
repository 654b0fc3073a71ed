"""Save and load forests as node tables: ``(model_id, tree_no, node_no, feature, split_value, log_odds)``."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from functools import cached_property, reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tabwright.boosting.forest import Forest, Node, Tree
from tabwright.boosting.params import BoostingParams
from tabwright.boosting.prediction import with_margin
from tabwright.sources import files
from tabwright.sources.tables import write_table
from tabwright.sources.workspace import checkpoint, create_local_dataframe

NODE_COLUMNS = ("model_id", "tree_no", "node_no", "feature", "split_value", "log_odds")

# Loaded trees are sent to every scoring task. This many nodes take about 50 MB.
NODES_PER_LOAD = 1_000_000

# Takes a DataFrame, forests keyed by model ID and any extra arguments. See ``tabwright.boosting.prediction``.
ForestJob = Callable[..., DataFrame]


def load_forests(
    nodes: DataFrame,
    features: Collection[str],
    learning_rate: float = BoostingParams.learning_rate,
) -> dict[int, Forest]:
    """Collect ``nodes`` to the driver as forests keyed by ascending ``model_id``.

    A node whose split column is not in ``features``, such as the label, has no condition and routes all rows to its
    right child. Use ``StoredForests`` for large tables.
    """
    models: dict[int, dict[int, dict[int, Node]]] = defaultdict(
        lambda: defaultdict(dict)
    )
    for model_id, tree_no, node_no, feature, split_value, log_odds in nodes.select(
        *NODE_COLUMNS
    ).collect():
        split_feature = feature if feature in features else None
        models[model_id][tree_no][node_no] = Node(
            log_odds=log_odds, feature=split_feature, split_value=split_value
        )
    return {
        model_id: Forest(
            {tree_no: Tree(trees[tree_no]) for tree_no in sorted(trees)}, learning_rate
        )
        for model_id, trees in sorted(models.items())
    }


class _TreeBatch(NamedTuple):
    """An inclusive ``(model_id, tree_no)`` range covering either complete forests or part of a single forest."""

    first: tuple[int, int]
    last: tuple[int, int]
    n_nodes: int

    @property
    def condition(self) -> str:
        (first_model, first_tree), (last_model, last_tree) = self.first, self.last
        model_filter = f"model_id BETWEEN {first_model} AND {last_model}"
        return (
            f"{model_filter} AND tree_no BETWEEN {first_tree} AND {last_tree}"
            if first_model == last_model
            else model_filter
        )


def _merge_tree_batches(batches: Iterator[_TreeBatch]) -> list[_TreeBatch]:
    """Merge consecutive batches as long as the result stays within ``NODES_PER_LOAD`` nodes."""
    merged = []
    for batch in batches:
        if merged and merged[-1].n_nodes + batch.n_nodes <= NODES_PER_LOAD:
            merged[-1] = _TreeBatch(
                merged[-1].first, batch.last, merged[-1].n_nodes + batch.n_nodes
            )
        else:
            merged.append(batch)
    return merged


class StoredForests:
    """Stored forests of any number and size, loaded in batches of at most ``NODES_PER_LOAD`` nodes or a single tree.

    Leaf values are stored unscaled, so the learning rate is supplied here.
    """

    def __init__(
        self,
        nodes: DataFrame,
        features: Collection[str],
        learning_rate: float = BoostingParams.learning_rate,
    ):
        self.nodes = nodes
        self.features = features
        self.learning_rate = learning_rate

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        path: str,
        features: Collection[str],
        learning_rate: float = BoostingParams.learning_rate,
    ) -> StoredForests:
        """Read the forests at ``path``. A rate saved by ``save_forest`` takes precedence over ``learning_rate``."""
        metadata = files.read_completion_marker(spark, path) or {}
        return cls(
            spark.read.parquet(path),
            features,
            metadata.get("learning_rate", learning_rate),
        )

    def per_forest(self, job: ForestJob, rows: DataFrame, *args: object) -> DataFrame:
        """Run a ``job`` that produces per-forest results, such as ``predict_with_each``."""
        return self._run(
            lambda df, forests: job(df, forests, *args), rows, on_every_part=False
        )

    def per_tree(self, job: ForestJob, rows: DataFrame, *args: object) -> DataFrame:
        """Run a ``job`` that produces per-tree results, such as ``learning_curves``."""
        return self._run(
            lambda df, forests: job(df, forests, *args), rows, on_every_part=True
        )

    def with_only_forest(
        self, job: Callable[[DataFrame, Forest], DataFrame], rows: DataFrame
    ) -> DataFrame:
        """Run a ``job`` such as ``predict`` with the table's only forest. An empty table is a forest with no trees."""

        def run_with_single_forest(
            df: DataFrame, forests: dict[int, Forest]
        ) -> DataFrame:
            (forest,) = forests.values() or [Forest({}, self.learning_rate)]
            return job(df, forest)

        return self.per_forest(run_with_single_forest, rows)

    def _run(self, job: ForestJob, rows: DataFrame, on_every_part: bool) -> DataFrame:
        """Process tree batches sequentially, accumulating row margins when a forest spans multiple batches."""
        if self._at_once is not None:
            return job(rows, self._at_once)
        results, input_df = [], rows
        for batch, next_batch in zip(self._loads, [*self._loads[1:], None]):
            forests = load_forests(
                self.nodes.filter(batch.condition), self.features, self.learning_rate
            )
            partial_forest = next_batch and forests.get(next_batch.first[0])
            if on_every_part or not partial_forest:
                results.append(checkpoint(job(input_df, forests)))
            input_df = (
                checkpoint(with_margin(input_df, partial_forest))
                if partial_forest
                else rows
            )
        return reduce(DataFrame.union, results)

    @cached_property
    def _at_once(self) -> dict[int, Forest] | None:
        fits_in_one_batch = self.nodes.count() <= NODES_PER_LOAD
        return (
            load_forests(self.nodes, self.features, self.learning_rate)
            if fits_in_one_batch
            else None
        )

    @cached_property
    def _loads(self) -> list[_TreeBatch]:
        tree_sizes = (
            self.nodes.groupBy(*NODE_COLUMNS[:2])
            .count()
            .orderBy(*NODE_COLUMNS[:2])
            .toLocalIterator()
        )
        trees = (_TreeBatch(row[:2], row[:2], row[2]) for row in tree_sizes)
        forests = (
            _merge_tree_batches(model_trees)
            for _, model_trees in groupby(trees, lambda tree: tree.first[0])
        )
        batches = []
        for is_single_batch, forest_group in groupby(
            forests, lambda parts: len(parts) == 1
        ):
            parts = (part for forest in forest_group for part in forest)
            batches += _merge_tree_batches(parts) if is_single_batch else parts
        return batches


def node_table(spark: SparkSession, forest: Forest) -> DataFrame:
    """Return one row per node of a fitted forest, including its training row count, weight and gain."""
    rows = [
        (tree_no, node_no, *node)
        for tree_no, tree in forest.trees.items()
        for node_no, node in sorted(tree.nodes.items())
    ]
    fields = "n_rows bigint, weight double, log_odds double, feature string, split_value double, gain double"
    return create_local_dataframe(spark, rows, f"tree_no int, node_no int, {fields}")


def save_forest(
    spark: SparkSession, forest: Forest, path: str, model_id: int = 1
) -> DataFrame:
    """Write a forest's nodes, with its learning rate as metadata, for loading with ``StoredForests.read``."""
    nodes = node_table(spark, forest).selectExpr(
        f"{model_id}L AS model_id", *NODE_COLUMNS[1:]
    )
    return write_table(nodes.coalesce(1), path, learning_rate=forest.learning_rate)
