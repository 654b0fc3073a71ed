"""Train gradient-boosted forests one tree at a time, growing each tree level by level.

Rows stay in packed blocks on the executors. Each tree uses a small cached sample with its gradients, and each
level aggregates that sample into histograms. Multiple models, such as cross-validation folds or hyperparameter
search trials, are trained together and share every pass over the data.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.boosting import cuts
from tabwright.boosting.blocks import (
    FEATURE_COLUMNS,
    FeatureBlock,
    DerivedFeatures,
    block_rows,
    bitmap_to_indices,
    limit_arrow_batch_size,
    pack,
    vector,
)
from tabwright.boosting.forest import ROOT_NODE_ID, Forest, Node, Tree, probability
from tabwright.boosting.histograms import (
    MIN_BUCKETS,
    FeatureRange,
    G,
    H,
    N,
    compute_feature_ranges,
)
from tabwright.boosting.params import BoostingParams
from tabwright.functions.sql import array, literal, quote
from tabwright.operators.sampling import (
    DEFAULT_SEED,
    sample_flags_sql,
    sample_tree_features,
    tree_sample_spec,
)
from tabwright.operators.tasks import register_module_by_value
from tabwright.sources.workspace import cached, checkpoint

# Checkpoint margins after this many trees. In between, the outputs of newer trees are recomputed.
TREES_PER_CHECKPOINT = 25

register_module_by_value(__name__)


@dataclass(frozen=True)
class FitSpec:
    """Configuration for fitting one model on the rows matching the SQL predicate ``among``.

    A positive ``cut_tolerance`` allows approximate split candidates, with weighted rank error up to that fraction.
    On very large tables with continuous features, this avoids the extra passes needed for exact candidates.
    """

    features: Sequence[str]
    params: BoostingParams = field(default_factory=BoostingParams)
    among: str = "true"
    cut_tolerance: float = 0.0


class FitResult(NamedTuple):
    """A fitted forest, the index of its fit spec, and its share of the time spent on shared passes."""

    position: int
    forest: Forest
    seconds: float


class _SampleSpec(NamedTuple):
    """Sampling inputs for a model's next tree: row bitmap index, features and trees since the last checkpoint."""

    flag: int
    features: Sequence[str]
    unstored: Forest


def fit_forest(
    rows: DataFrame,
    row_id: str,
    label: str,
    spec: FitSpec,
    seed: int = DEFAULT_SEED,
    derived: DerivedFeatures | None = None,
) -> Forest:
    """Fit one forest to a 0/1 label, starting from probability 0.5. ``row_id`` must be unique."""
    return dict(fit_forests(rows, row_id, label, [spec], seed, derived))[0]


def fit_forests(
    rows: DataFrame,
    row_id: str,
    label: str,
    specs: Sequence[FitSpec],
    seed: int = DEFAULT_SEED,
    derived: DerivedFeatures | None = None,
) -> Iterator[tuple[int, Forest]]:
    """Yield ``(index in specs, forest)`` as each model finishes training. Models are independent of each other."""
    with TrainingSet(rows, row_id, label, specs, seed, derived) as training_set:
        yield from (
            (position, forest) for position, forest, _ in training_set.fit(specs)
        )


def _get_row_sample_key(spec: FitSpec, tree_no: int) -> tuple[float, str, int]:
    """Return a sample key shared by models with the same filter and ratio. At ratio 1, all trees use one sample."""
    return (
        spec.params.sample_ratio,
        spec.among,
        tree_no if spec.params.sample_ratio < 1 else 0,
    )


class TrainingSet:
    """Context manager that packs training rows once and caches them for reuse across models.

    Supports any fit whose features and per-tree row samples are covered by ``specs``.
    Features listed in ``derived`` do not need to exist as input columns.
    """

    def __init__(
        self,
        rows: DataFrame,
        row_id: str,
        label: str,
        specs: Sequence[FitSpec],
        seed: int = DEFAULT_SEED,
        derived: DerivedFeatures | None = None,
    ):
        required_features = dict.fromkeys(
            name for spec in specs for name in spec.features
        )
        derived_names = [
            name for name in required_features if derived and name in derived.names
        ]
        input_cols = [name for name in required_features if name not in derived_names]
        self._seed = seed
        self._features = [*input_cols, *derived_names]
        self._draws = sorted(
            {
                _get_row_sample_key(spec, tree_no)
                for spec in specs
                for tree_no in range(1, spec.params.epoch + 1)
            }
        )
        sample_specs = [
            tree_sample_spec(tree_no, ratio, seed, predicate)
            for ratio, predicate, tree_no in self._draws
            if ratio < 1
        ]
        full_sample_flags = array(
            f"coalesce({predicate}, false)"
            for ratio, predicate, _ in self._draws
            if ratio == 1
        )
        error_expr = f"raise_error({literal(f'the label {label} must be 0 or 1')})"
        vector_exprs = {
            "label": f"TINYINT(IF({quote(label)} IN (0, 1), {quote(label)}, {error_expr}))",
            "drawn": f"concat({sample_flags_sql(rows, row_id, sample_specs)}, {full_sample_flags})",
        }
        filtered_df = rows.filter(
            " OR ".join(dict.fromkeys(f"({spec.among})" for spec in specs))
        )
        read_fraction = sum(
            spec.params.sample_ratio * spec.params.feature_ratio for spec in specs
        )
        self._blocks = pack(
            filtered_df,
            input_cols,
            vector_exprs,
            read_fraction,
            derived and derived._replace(names=derived_names),
        )

    def __enter__(self) -> TrainingSet:
        self._extents = compute_feature_ranges(self._blocks.cache(), self._features)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.unpersist()

    def fit(self, specs: Sequence[FitSpec]) -> Iterator[FitResult]:
        """Yield fitted models in ascending order of tree count.

        Sampling is seeded, so specs that differ only in ``epoch`` are prefixes of one forest, which is trained once.
        """
        group_keys = [
            replace(
                spec,
                features=tuple(spec.features),
                params=replace(spec.params, epoch=0),
            )
            for spec in specs
        ]
        max_epoch_specs = dict(
            sorted(zip(group_keys, specs), key=lambda pair: pair[1].params.epoch)
        )
        for n_trees, states in enumerate(self._boost(list(max_epoch_specs.values()))):
            state_by_group = dict(zip(max_epoch_specs, states))
            yield from (
                FitResult(i, *state_by_group[group_keys[i]])
                for i, spec in enumerate(specs)
                if spec.params.epoch == n_trees
            )

    def _boost(self, specs: Sequence[FitSpec]) -> Iterator[list[tuple[Forest, float]]]:
        """Yield ``(forest, seconds)`` for every model, once before training and after each boosting round."""
        trees: list[dict[int, Tree]] = [{} for _ in specs]
        blocks, n_checkpointed, seconds = self._blocks, 0, Counter()

        def build_forests(after: int = 0) -> list[Forest]:
            return [
                Forest(
                    {
                        tree_no: tree
                        for tree_no, tree in model_trees.items()
                        if tree_no > after
                    },
                    spec.params.learning_rate,
                )
                for model_trees, spec in zip(trees, specs)
            ]

        yield [(forest, 0.0) for forest in build_forests()]
        for tree_no in range(1, max(spec.params.epoch for spec in specs) + 1):
            if tree_no - n_checkpointed > TREES_PER_CHECKPOINT:
                blocks = self._with_margins(blocks, build_forests(after=n_checkpointed))
                n_checkpointed = tree_no - 1
            draws, builders = {}, {}
            for model, (spec, pending_forest) in enumerate(
                zip(specs, build_forests(after=n_checkpointed))
            ):
                if spec.params.epoch >= tree_no:
                    features = sample_tree_features(
                        spec.features, tree_no, spec.params.feature_ratio, self._seed
                    )
                    draws[model] = _SampleSpec(
                        self._draws.index(_get_row_sample_key(spec, tree_no)),
                        features,
                        pending_forest,
                    )
                    builders[model] = _TreeBuilder(
                        spec,
                        {name: self._extents[name] for name in features},
                        len(specs),
                    )
            with limit_arrow_batch_size(blocks.sparkSession), cached(
                _samples(blocks, self._features, draws)
            ) as samples_df:
                seconds += _grow_trees(samples_df, builders)
            for model, builder in builders.items():
                trees[model][tree_no] = Tree(builder.nodes)
            yield [
                (forest, seconds[model]) for model, forest in enumerate(build_forests())
            ]

    def _with_margins(
        self, blocks: DataFrame, pending_forests: Sequence[Forest]
    ) -> DataFrame:
        """Checkpoint only the margins, then join them to the cached blocks without shuffling the blocks."""
        with limit_arrow_batch_size(blocks.sparkSession):
            margins_df = checkpoint(
                _update_margins(blocks, self._features, pending_forests)
            )
        copartitioned_df = margins_df.repartitionById(
            self._blocks.rdd.getNumPartitions(), F.col("block")
        )
        return self._blocks.join(copartitioned_df.hint("shuffle_hash"), "block")


def _grow_trees(samples_df: DataFrame, builders: Mapping[int, _TreeBuilder]) -> Counter:
    """Grow one tree per model, level by level. Return seconds per model, allocated in proportion to cells read."""
    seconds = Counter()
    while searches := {
        model: builder.next_search()
        for model, builder in builders.items()
        if builder.waiting
    }:
        start_time = time.perf_counter()
        cuts.run_searches(samples_df, searches)
        seconds_per_cell = (time.perf_counter() - start_time) / sum(
            builders[model].cells_per_row for model in searches
        )
        for model, search in searches.items():
            builders[model].split(search)
            seconds[model] += seconds_per_cell * builders[model].cells_per_row
    return seconds


def _get_stored_margins(row: pa.StructScalar, model: int) -> np.ndarray:
    return (
        vector(row["margins"][model])
        if "margins" in row
        else np.zeros(row["n_rows"].as_py())
    )


def _update_margins(
    blocks: DataFrame, features: Sequence[str], pending_forests: Sequence[Forest]
) -> DataFrame:
    """Add the outputs of trees grown since the last checkpoint to each model's stored ``margins``, per block."""

    def add_tree_outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in block_rows(batches):
            block = FeatureBlock.of(row, features)
            deltas = (
                forest.margin(block.goes_left, block.n_rows)
                for forest in pending_forests
            )
            margins = [
                _get_stored_margins(row, model) + delta
                for model, delta in enumerate(deltas)
            ]
            yield pa.record_batch({"block": [row["block"]], "margins": [margins]})

    return blocks.mapInArrow(
        add_tree_outputs, "block int, margins array<array<double>>"
    )


def _samples(
    blocks: DataFrame, features: Sequence[str], draws: Mapping[int, _SampleSpec]
) -> DataFrame:
    """Return each model's sampled rows and features with the log loss's negative gradient ``g`` and Hessian ``h``."""

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in block_rows(batches):
            block = FeatureBlock.of(row, features)
            for model, (
                bitmap_index,
                sampled_features,
                pending_forest,
            ) in draws.items():
                row_indices = bitmap_to_indices(row["drawn"][bitmap_index])
                margin_delta = pending_forest.margin(
                    block.subset(row_indices, pending_forest.features).goes_left,
                    len(row_indices),
                )
                p = probability(
                    margin_delta + _get_stored_margins(row, model).take(row_indices)
                )
                gradients = {
                    "g": [vector(row["label"]).take(row_indices) - p],
                    "h": [p * (1 - p)],
                }
                yield pa.record_batch(
                    {"model": [model]}
                    | block.subset(row_indices, sampled_features).columns()
                    | gradients
                )

    return blocks.mapInArrow(
        sample_partition,
        f"model long, {FEATURE_COLUMNS}, g array<double>, h array<double>",
    )


class _TreeBuilder:
    """Builds one tree, tracking its ``nodes`` and the ``waiting`` queue of leaves to evaluate for a split."""

    def __init__(
        self, spec: FitSpec, features: Mapping[str, FeatureRange], n_models: int
    ):
        self.fit, self.n_models = spec, n_models
        self.features = features if spec.params.tree_height else {}
        self.cells_per_row = spec.params.sample_ratio * (len(self.features) + 1)
        self.nodes = {ROOT_NODE_ID: Node()}
        self.waiting = [ROOT_NODE_ID]
        self._searched: list[int] = []

    def next_search(self) -> cuts.SplitSearch:
        """Create a split search for as many queued leaves as fit in one pass (a whole level for shallow trees)."""
        bucket_budget = cuts.BUCKETS_PER_PASS // self.n_models
        max_leaves = max(
            1,
            bucket_budget
            // (MIN_BUCKETS * self.fit.params.quantiles * max(len(self.features), 1)),
        )
        self._searched, self.waiting = (
            self.waiting[:max_leaves],
            self.waiting[max_leaves:],
        )
        return cuts.SplitSearch(
            Tree(self.nodes),
            self._searched,
            self.features,
            self.fit.params,
            bucket_budget,
            self.fit.cut_tolerance,
        )

    def split(self, search: cuts.SplitSearch) -> None:
        params = self.fit.params
        self.nodes |= {
            node_id: self._leaf(sums)
            for node_id, sums in zip(self._searched, search.totals)
        }
        best_splits, gains = search.best()
        feature_names = list(self.features)
        for node_index, feature_index, split_value, left_sums, _, gain in zip(
            *best_splits, gains
        ):
            node_id, sums = self._searched[node_index], search.totals[node_index]
            if sums[H] <= params.cover:
                continue
            split_fields = {
                "feature": feature_names[feature_index],
                "split_value": float(split_value),
                "gain": float(gain),
            }
            self.nodes[node_id] = self.nodes[node_id]._replace(**split_fields)
            for child_id, child_sums in (
                (2 * node_id, left_sums),
                (2 * node_id + 1, sums - left_sums),
            ):
                self.nodes[child_id] = self._leaf(child_sums)
                if (
                    child_id.bit_length() <= params.tree_height
                    and child_sums[N] > 1
                    and child_sums[H] > params.cover
                ):
                    self.waiting.append(child_id)

    def _leaf(self, sums: np.ndarray) -> Node:
        return Node(
            int(sums[N]),
            float(sums[H]),
            float(
                cuts.compute_leaf_value(sums[G], sums[H], self.fit.params.reg_lambda)
            ),
        )
