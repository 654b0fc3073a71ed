"""Base classes for using plain dataclasses as ``pyspark.ml.Pipeline`` stages."""

from __future__ import annotations

from pyspark.ml import Estimator, Transformer


class Learner(Estimator):
    """Base estimator for dataclasses of hyperparameters. ``fit`` uses only the training data."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


class Learned(Transformer):
    """Base transformer for dataclasses of fitted state. ``transform`` applies it to any input and keeps every row."""

    def __post_init__(self) -> None:
        Transformer.__init__(self)
