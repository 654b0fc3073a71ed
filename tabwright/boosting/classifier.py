"""Spark ML estimator for boosted trees over named columns, compatible with ``Pipeline`` and ``CrossValidator``."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasSeed
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.boosting.forest import Forest
from tabwright.boosting.params import PARAMETER_TYPES, BoostingParams
from tabwright.boosting.prediction import predict
from tabwright.boosting.trainer import FitSpec, fit_forest, fit_forests
from tabwright.operators.sampling import DEFAULT_SEED


def _make_param(name: str, doc: str, converter=TypeConverters.toFloat) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class BoostedTreesClassifier(Estimator, HasInputCols, HasLabelCol, HasSeed):
    """Fits a forest to predict the 0/1 ``labelCol`` from numeric ``inputCols``, which may contain missing values."""

    rowIdCol = _make_param(
        "rowIdCol",
        "unique column whose hash decides each tree's rows",
        TypeConverters.toString,
    )
    epoch = _make_param("epoch", "number of trees", TypeConverters.toInt)
    reg_lambda = _make_param("reg_lambda", "L2 penalty on leaf values")
    gamma = _make_param("gamma", "gain that a split must exceed")
    cover = _make_param("cover", "weight that a node must exceed to be split")
    learning_rate = _make_param("learning_rate", "factor on every leaf value")
    quantiles = _make_param(
        "quantiles", "split candidates per node and feature", TypeConverters.toInt
    )
    tree_height = _make_param(
        "tree_height", "most splits on a path", TypeConverters.toInt
    )
    feature_ratio = _make_param("feature_ratio", "share of the features drawn per tree")
    sample_ratio = _make_param("sample_ratio", "share of the rows drawn per tree")
    cut_tolerance = _make_param(
        "cut_tolerance", "allowed error in the weighted rank of a split candidate"
    )

    def __init__(self, **kwargs: Any):
        super().__init__()
        self._setDefault(
            rowIdCol="row_id",
            seed=DEFAULT_SEED,
            cut_tolerance=0.0,
            **asdict(BoostingParams()),
        )
        self._set(**kwargs)

    def _as_fit(self) -> FitSpec:
        params = BoostingParams(
            **{name: self.getOrDefault(name) for name in PARAMETER_TYPES}
        )
        return FitSpec(
            self.getInputCols(),
            params,
            cut_tolerance=self.getOrDefault(self.cut_tolerance),
        )

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        row_id_col = self.getOrDefault(self.rowIdCol)
        return BoostedTreesModel(
            fit_forest(
                dataset, row_id_col, self.getLabelCol(), self._as_fit(), self.getSeed()
            )
        )

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, BoostedTreesModel]]:
        """Fit all param maps in shared passes over the data, unless any overrides the row ID, label or seed."""
        if not paramMaps or any(
            param in param_map
            for param_map in paramMaps
            for param in (self.rowIdCol, self.labelCol, self.seed)
        ):
            return super().fitMultiple(dataset, paramMaps)
        specs = [self.copy(param_map)._as_fit() for param_map in paramMaps]
        forests = fit_forests(
            dataset,
            self.getOrDefault(self.rowIdCol),
            self.getLabelCol(),
            specs,
            self.getSeed(),
        )
        return iter([(index, BoostedTreesModel(forest)) for index, forest in forests])


class BoostedTreesModel(Model):
    """Adds a two-class ``probability`` vector and a ``prediction`` column, typed as Spark's evaluators expect.

    See ``tabwright.sources.forests`` for saving and loading the ``forest``.
    """

    def __init__(self, forest: Forest):
        super().__init__()
        self.forest = forest

    def _transform(self, dataset: DataFrame) -> DataFrame:
        probability_vector = array_to_vector(
            F.expr("array(1 - probability, probability)")
        )
        scored_df = predict(dataset, self.forest)
        return scored_df.withColumns(
            {
                "probability": probability_vector,
                "prediction": F.expr("DOUBLE(prediction)"),
            }
        )
