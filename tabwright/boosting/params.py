"""Gradient boosting hyperparameters, their defaults and the default search grid."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields
from typing import Any

# Added to every denominator to avoid division by zero when a node's Hessian sum and reg_lambda are both 0.
EPSILON = 1e-5


@dataclass(frozen=True, order=True)
class BoostingParams:
    """Hyperparameters for a gradient-boosted forest.

    Attributes:
        epoch: Number of trees (boosting rounds).
        reg_lambda: L2 regularization on leaf values.
        gamma: Gain threshold that a split must exceed.
        cover: Threshold that a node's Hessian sum, the sum of p(1-p), must exceed for it to be split.
        learning_rate: Shrinkage factor applied to every leaf value.
        quantiles: Number of split candidates per node and feature.
        tree_height: Maximum tree depth, counted in splits from root to leaf.
        feature_ratio: Fraction of features sampled for each tree.
        sample_ratio: Fraction of rows sampled for each tree.
    """

    epoch: int = 10
    reg_lambda: float = 1.0
    gamma: float = 0.0
    cover: float = 0.0
    learning_rate: float = 0.3
    quantiles: int = 5
    tree_height: int = 6
    feature_ratio: float = 0.25
    sample_ratio: float = 0.25

    def __post_init__(self) -> None:
        if not all(
            value >= 0
            for value in (
                self.epoch,
                self.reg_lambda,
                self.gamma,
                self.cover,
                self.learning_rate,
            )
        ):
            raise ValueError(
                "epoch, reg_lambda, gamma, cover and learning_rate must not be negative"
            )
        if self.quantiles < 1:
            raise ValueError("quantiles must be at least 1")
        if not 0 <= self.tree_height <= 30:
            raise ValueError(
                "tree_height must be from 0 to 30, so that node numbers fit 32 bits"
            )
        if not (0 < self.feature_ratio <= 1 and 0 < self.sample_ratio <= 1):
            raise ValueError(
                "feature_ratio and sample_ratio must be above 0 and at most 1"
            )

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> BoostingParams:
        """Build parameters from a config mapping or a trial log row, using defaults for missing keys."""
        if unknown := values.keys() - PARAMETER_TYPES.keys():
            raise ValueError(
                f"unknown parameters {sorted(unknown)}; choose from {list(PARAMETER_TYPES)}"
            )
        if invalid := [
            name
            for name, value in values.items()
            if PARAMETER_TYPES[name] == "int" and value != int(value)
        ]:
            raise ValueError(f"parameters that must be whole numbers: {invalid}")
        return cls(
            **{
                name: (int if PARAMETER_TYPES[name] == "int" else float)(value)
                for name, value in values.items()
            }
        )


PARAMETER_TYPES = {
    field.name: "int" if field.type == "int" else "double"
    for field in fields(BoostingParams)
}

# 1,024 combinations.
DEFAULT_GRID = {
    "epoch": (10, 25, 50, 100),
    "reg_lambda": (0, 1),
    "gamma": (0, 1, 5, 10),
    "cover": (0, 1, 3, 5),
    "learning_rate": (0.1, 0.3),
    "quantiles": (5, 13),
    "tree_height": (3, 6),
    "feature_ratio": (0.25,),
    "sample_ratio": (0.25,),
}
