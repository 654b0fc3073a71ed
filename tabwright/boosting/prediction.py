"""Predictions, learning curves and leaf statistics for fitted forests, each in one pass without shuffling input rows.

Trees are evaluated on Arrow batches because a few thousand nodes written as nested SQL conditions exceed the JVM's
method size limit for compilation. If the input has a ``BASE_MARGIN_COL`` column from previously applied trees,
every function in this module uses it as the initial margin.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.boosting.forest import Forest, RowSelector, probability
from tabwright.boosting.params import EPSILON
from tabwright.functions.metrics import LOG_FLOOR
from tabwright.functions.sql import literal, quote, quote_all
from tabwright.operators.reshape import aggregate, with_columns
from tabwright.operators.tasks import (
    numeric_array_sql,
    register_module_by_value,
    to_matrix,
    to_numpy,
)
from tabwright.sources.workspace import create_local_dataframe

BASE_MARGIN_COL = "_margin"
PREDICTION_EXPR = "INT(probability > 0.5)"
_PROBABILITY_BOUNDS = np.nextafter(0, 1), np.nextafter(1, 0)

register_module_by_value(__name__)


def _get_input_columns(rows: DataFrame, forests: Iterable[Forest]) -> list[str]:
    """Return the columns of ``rows`` that any forest splits on, so unused columns stay in the JVM."""
    used_features = set().union(*(forest.features for forest in forests))
    return [name for name in rows.columns if name in used_features]


def _build_projection(rows: DataFrame, input_cols: Sequence[str]) -> list[str]:
    base_margin = BASE_MARGIN_COL if BASE_MARGIN_COL in rows.columns else "0D"
    return [f"{numeric_array_sql(input_cols)} AS inputs", f"{base_margin} AS start"]


class _ScoringBatch(NamedTuple):
    """Feature values and base margins for a batch of rows within a task."""

    values: Mapping[str, np.ndarray]
    start: np.ndarray

    @classmethod
    def of(
        cls,
        input_cols: Sequence[str],
        feature_arrays: pa.ListArray,
        base_margins: pa.Array,
    ) -> _ScoringBatch:
        return cls(
            dict(zip(input_cols, to_matrix(feature_arrays))), to_numpy(base_margins)
        )

    def goes_left(
        self, feature: str, split_value: float, rows: RowSelector
    ) -> np.ndarray:
        return (
            self.values[feature][rows] <= split_value
            if feature in self.values
            else np.False_
        )

    def take(self, rows: RowSelector) -> _ScoringBatch:
        return self._make(
            [
                {name: column[rows] for name, column in self.values.items()},
                self.start[rows],
            ]
        )

    def margins(self, forest: Forest) -> np.ndarray:
        return self.start + forest.margin(self.goes_left, len(self.start))

    def probabilities(self, forest: Forest) -> np.ndarray:
        return probability(self.margins(forest)).clip(*_PROBABILITY_BOUNDS)


def _build_score_column(
    rows: DataFrame,
    forests: Iterable[Forest],
    result_type: str,
    score_fn: Callable[..., pa.Array],
    *extra_cols: str,
) -> Column:
    """Build an Arrow UDF column that calls ``score_fn`` with each batch and the values of ``extra_cols``."""
    input_cols = _get_input_columns(rows, forests)

    def score_batch(feature_arrays, base_margins, *extra_arrays):
        return score_fn(
            _ScoringBatch.of(input_cols, feature_arrays, base_margins), *extra_arrays
        )

    return F.arrow_udf(score_batch, result_type)(
        *map(F.expr, _build_projection(rows, input_cols)), *quote_all(extra_cols)
    )


def _add_prediction_columns(rows: DataFrame, probabilities: Column) -> DataFrame:
    return with_columns(
        rows.withColumn("probability", probabilities), {"prediction": PREDICTION_EXPR}
    ).drop(BASE_MARGIN_COL)


def with_margin(
    rows: DataFrame, forest: Forest, name: str = BASE_MARGIN_COL
) -> DataFrame:
    """Add each row's margin (log odds) as column ``name``."""
    return rows.withColumn(
        name,
        _build_score_column(
            rows, [forest], "double", lambda batch: pa.array(batch.margins(forest))
        ),
    )


def predict(rows: DataFrame, forest: Forest) -> DataFrame:
    """Add ``probability`` (of class 1) and ``prediction`` columns to a batch or streaming DataFrame."""
    probabilities = _build_score_column(
        rows, [forest], "double", lambda batch: pa.array(batch.probabilities(forest))
    )
    return _add_prediction_columns(rows, probabilities)


def predict_by_position(
    rows: DataFrame, forests: Sequence[Forest], position_col: str
) -> DataFrame:
    """Like ``predict``, but score each row with the forest at the index given by ``position_col``."""

    def score_by_position(batch: _ScoringBatch, positions: pa.Array) -> pa.Array:
        probabilities = np.full(len(positions), np.nan)
        for i, forest in enumerate(forests):
            row_indices = np.flatnonzero(to_numpy(positions) == i)
            probabilities[row_indices] = batch.take(row_indices).probabilities(forest)
        return pa.array(probabilities, from_pandas=True)

    return _add_prediction_columns(
        rows,
        _build_score_column(rows, forests, "double", score_by_position, position_col),
    )


def predict_with_each(
    rows: DataFrame, forests: Mapping[int, Forest], *keep: str
) -> DataFrame:
    """Score every row with every forest, returning ``(model_id, keep..., probability, prediction)``."""

    def score_all_forests(batch: _ScoringBatch) -> pa.Array:
        scores = np.column_stack(
            [batch.probabilities(forest) for forest in forests.values()]
        )
        return pa.ListArray.from_arrays(
            np.arange(0, scores.size + 1, len(forests), np.int32), scores.ravel()
        )

    result_type = "array<double>"
    scores = (
        _build_score_column(rows, forests.values(), result_type, score_all_forests)
        if forests
        else F.array().cast(result_type)
    )
    exploded_df = rows.select(
        *quote_all(keep), F.posexplode(scores).alias("_model", "probability")
    )
    model_id_expr = (
        f"CAST({literal(list(forests))} AS array<bigint>)[_model] AS model_id"
    )
    return exploded_df.selectExpr(
        model_id_expr,
        *quote_all(keep),
        "probability",
        f"{PREDICTION_EXPR} AS prediction",
    )


def learning_curves(
    rows: DataFrame, forests: Mapping[int, Forest], label: str, by: str | None = None
) -> DataFrame:
    """Compute each forest's loss and accuracy after every tree, optionally grouped by a column such as the data split.

    ``log_loss`` is the mean over all rows; ``positive_log_loss_sum`` is the sum over class 1 rows only.
    Without ``by``, the result includes every tree even if the input is empty.
    """
    input_cols = _get_input_columns(rows, forests.values())
    tree_keys = [
        (model_id, tree_no)
        for model_id, forest in forests.items()
        for tree_no in forest.trees
    ]

    def aggregate_batch(batch: pa.RecordBatch) -> Iterator[tuple[float, ...]]:
        scoring_batch = _ScoringBatch.of(input_cols, batch["inputs"], batch["start"])
        is_positive = to_numpy(batch["label"]) == 1
        for forest in forests.values():
            cumulative_output = np.zeros(len(batch))
            for tree in forest.trees.values():
                cumulative_output += tree.output(scoring_batch.goes_left, len(batch))
                p = probability(
                    scoring_batch.start + forest.learning_rate * cumulative_output
                )
                loss = -np.log(np.abs(~is_positive - p) + LOG_FLOOR)
                yield len(batch), loss.sum(), (
                    loss * is_positive
                ).sum(), np.count_nonzero((p > 0.5) == is_positive)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[str | None, np.ndarray] = {}
        for batch in batches:
            groups = batch["part"].dictionary_encode(null_encoding="encode")
            for code, group in enumerate(groups.dictionary.to_pylist()):
                sums = np.reshape(
                    list(
                        aggregate_batch(batch.filter(to_numpy(groups.indices) == code))
                    ),
                    (-1, 4),
                )
                totals[group] = totals.get(group, 0.0) + sums
        for group, sums in totals.items():
            key_arrays = pa.array([m for m, _ in tree_keys], pa.int64()), pa.array(
                [t for _, t in tree_keys], pa.int32()
            )
            yield pa.record_batch(
                [
                    *key_arrays,
                    pa.array([group] * len(tree_keys), pa.string()),
                    *sums.T.copy(),
                ],
                column_names,
            )

    column_names = [
        "model_id",
        "tree_no",
        "part",
        "n",
        "loss",
        "positive_loss",
        "n_right",
    ]
    schema = "model_id bigint, tree_no int, part string, " + ", ".join(
        f"{name} double" for name in column_names[3:]
    )
    group_expr = f"STRING({quote(by) if by else 'NULL'}) AS part"
    sums_df = rows.selectExpr(
        f"{quote(label)} AS label", group_expr, *_build_projection(rows, input_cols)
    ).mapInArrow(aggregate_partition, schema)
    if not by:
        sums_df = sums_df.union(
            create_local_dataframe(
                rows.sparkSession,
                [(*key, None, 0, 0, 0, 0) for key in tree_keys],
                schema,
            )
        )
    agg_exprs = {
        "log_loss": "try_divide(sum(loss), sum(n))",
        "positive_log_loss_sum": "sum(positive_loss)",
        "acc": "try_divide(sum(n_right), sum(n))",
    }
    curves_df = aggregate(sums_df, column_names[:3], agg_exprs)
    return curves_df.withColumnRenamed("part", by) if by else curves_df.drop("part")


def leaf_statistics(
    rows: DataFrame, forests: Mapping[int, Forest], label: str, reg_lambda: float = 1.0
) -> DataFrame:
    """Compute each non-empty leaf's row count, ``residual`` and ``weight`` given the preceding trees, and its
    refitted value ``new_log_odds``. Compare that value with the stored one to detect data drift.
    """
    input_cols = _get_input_columns(rows, forests.values())

    def aggregate_batch(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        scoring_batch = _ScoringBatch.of(input_cols, batch["inputs"], batch["start"])
        labels = to_numpy(batch["label"])
        for model_id, forest in forests.items():
            cumulative_output = np.zeros(len(batch))
            for tree_no, tree in forest.trees.items():
                if tree.leaves:
                    p = probability(
                        scoring_batch.start + forest.learning_rate * cumulative_output
                    )
                    leaf_indices, bin_weights = tree.route(
                        scoring_batch.goes_left, len(batch)
                    ), (None, labels - p, p * (1 - p))
                    yield (model_id, tree_no), np.array(
                        [
                            np.bincount(leaf_indices, w, len(tree.leaves))
                            for w in bin_weights
                        ]
                    )
                    cumulative_output += tree.leaf_values().take(leaf_indices)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            totals = {
                key: totals.get(key, 0.0) + sums for key, sums in aggregate_batch(batch)
            }
        for (model_id, tree_no), sums in totals.items():
            leaves = np.array(forests[model_id].trees[tree_no].leaves, np.int32)
            yield pa.record_batch(
                [
                    np.full(len(leaves), model_id),
                    np.full_like(leaves, tree_no),
                    leaves,
                    *sums,
                ],
                column_names,
            )

    column_names = ["model_id", "tree_no", "node_no", "n", "g", "h"]
    projected_df = rows.selectExpr(
        f"DOUBLE({quote(label)}) AS label", *_build_projection(rows, input_cols)
    )
    sums_df = projected_df.mapInArrow(
        aggregate_partition,
        "model_id bigint, tree_no int, node_no int, n double, g double, h double",
    )
    agg_exprs = {
        "n_rows": "BIGINT(sum(n))",
        "residual": "sum(g)",
        "weight": "sum(h)",
        "new_log_odds": f"sum(g) / (sum(h) + {literal(reg_lambda + EPSILON)})",
    }
    return aggregate(sums_df.where("n > 0"), column_names[:3], agg_exprs)
