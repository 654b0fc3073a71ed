"""Group statistics: supported aggregations, feature naming and derived ratio features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from tabwright.functions.sql import quote, snap_to_zero

NUMERIC_STATS = ("mean", "var", "max", "min", "skew", "median")
CATEGORICAL_STATS = ("mean", "var", "max", "min", "median", "count", "nunique")
EXTRA_STATS = ("q1", "q2", "sum", "std", "sem", "kurt", "size", "any", "all")
SUPPORTED_STATS = frozenset({*NUMERIC_STATS, *CATEGORICAL_STATS, *EXTRA_STATS})
# These statistics refer to individual rows, so they require a row id.
ROW_STATS = frozenset({"first", "last", "idxmin", "idxmax"})

# q1 and q2 are the lower and upper quartiles.
QUANTILES = {"q1": 0.25, "median": 0.5, "q2": 0.75}

# The ``extension`` option derives nine features from five statistics. In the name templates, c is the aggregated
# column and k is the group key. In the formulas, x is the operand and 1e-5 guards against division by zero.
DERIVED_STAT_INPUTS = ("mean", "var", "median", "q1", "q2")
DERIVED_STAT_TEMPLATES = {
    "dive1": ("{c}_dive1_{c}_{k}_mean", "try_divide({x}, {mean} + 1e-5)"),
    "dive2": ("{c}_dive2_{c}_{k}_median", "try_divide({x}, {median} + 1e-5)"),
    "minus1": ("{c}_minus1_{c}_{k}_mean", snap_to_zero("{x} - {mean}")),
    "minus2": ("{c}_minus2_{c}_{k}_median", snap_to_zero("{x} - {median}")),
    "norm": (
        "{c}_norm_{k}",
        "try_divide(" + snap_to_zero("{x} - {mean}") + ", sqrt({var}) + 1e-5)",
    ),
    "gap": ("{c}_gap_{k}", snap_to_zero("{q2} - {q1}")),
    "mag1": ("{c}_mag1_{k}", snap_to_zero("{median} - {mean}")),
    "mag2": ("{c}_mag2_{k}", "try_divide({median}, {mean} + 1e-5)"),
    "cv": ("{c}_cv_{k}", "try_divide(sqrt({var}), {mean} + 1e-5)"),
}


def kurtosis(n: str, sum_squares: str, sum_fourth_powers: str, is_constant: str) -> str:
    """Return SQL for the bias-corrected excess kurtosis of n values, given the power sums of their deviations."""
    ratio = f"try_divide(DOUBLE({n}) * ({n} + 1) * {sum_fourth_powers}, pow({sum_squares}, 2))"
    excess = f"({n} - 1) / ({n} - 2) / ({n} - 3) * ({ratio} - 3 * ({n} - 1))"
    return f"IF({n} < 4, NULL, IF({is_constant}, 0D, {snap_to_zero(excess)}))"


def stat_column_name(position: int, stat: str) -> str:
    """Return the group table's column name for a statistic of the input column at ``position``."""
    return f"_{position}_{stat}"


@dataclass(frozen=True)
class StatisticsSpec:
    """The statistics to compute per group. Categorical columns must be numeric codes, since they are averaged.

    ``var`` is the sample variance, ``skew`` is the bias-corrected sample skewness, and quantiles are exact and
    linearly interpolated. Also supported are ``sum``, ``std``, ``sem`` (standard error of the mean), ``kurt``
    (bias-corrected excess kurtosis), ``size`` (row count, including missing values), ``any`` and ``all`` (non-zero
    is true), ``first`` and ``last`` (the non-missing value with the lowest and highest row id), and ``idxmin`` and
    ``idxmax`` (the lowest row id with the minimum and maximum value).

    ``extension`` adds ratio and difference features. Their operand is either the single numeric group key
    (``"key"``) or the row's own value in the aggregated column (``"value"``).
    """

    numeric: Sequence[str] = ()
    categorical: Sequence[str] = ()
    numeric_stats: Sequence[str] = NUMERIC_STATS
    categorical_stats: Sequence[str] = CATEGORICAL_STATS
    quartiles: bool = True
    extension: Literal["key", "value"] | None = None

    def __post_init__(self) -> None:
        if (
            unknown := {*self.numeric_stats, *self.categorical_stats}
            - SUPPORTED_STATS
            - ROW_STATS
        ):
            raise ValueError(
                f"unknown statistics {sorted(unknown)}; choose from {sorted(SUPPORTED_STATS | ROW_STATS)}"
            )
        if self.extension not in ("key", "value", None):
            raise ValueError("extension must be 'key', 'value' or None")
        if not self.columns:
            raise ValueError("there is no column to describe")

    @property
    def columns(self) -> list[str]:
        return [*self.numeric, *self.categorical]

    @property
    def learned(self) -> list[tuple[int, str]]:
        """The ``(position, statistic)`` pairs to aggregate, in feature order."""
        positions = range(len(self.columns))
        pairs = [
            (i, s)
            for i in positions
            for s in (
                self.numeric_stats if i < len(self.numeric) else self.categorical_stats
            )
        ]
        pairs += [
            (i, stat) for i in positions for stat in ("q1", "q2") if self.quartiles
        ]
        pairs += [
            (i, stat)
            for i in positions
            for stat in DERIVED_STAT_INPUTS
            if self.extension
        ]
        return list(dict.fromkeys(pairs))

    def derived(self, key: str | None = None) -> dict[str, str]:
        """Return SQL for each derived feature, by internal column name. ``key`` is the group key's SQL expression."""
        formulas = {}
        for i, column in enumerate(self.columns if self.extension else ()):
            operand = f"nanvl(DOUBLE({key if self.extension == 'key' else quote(column)}), NULL)"
            inputs = {stat: stat_column_name(i, stat) for stat in DERIVED_STAT_INPUTS}
            formulas |= {
                stat_column_name(i, stat): sql.format(x=operand, **inputs)
                for stat, (_, sql) in DERIVED_STAT_TEMPLATES.items()
            }
        return formulas

    def features(self, key_name: str, without: str | None = None) -> dict[str, str]:
        """Map feature names to internal column names, excluding the features of the column ``without``."""
        pairs = self.learned + [
            (i, stat)
            for i in range(len(self.columns))
            for stat in DERIVED_STAT_TEMPLATES
            if self.extension
        ]
        return {
            feature_name(self.columns[i], key_name, stat): stat_column_name(i, stat)
            for i, stat in pairs
            if self.columns[i] != without
        }


def feature_name(column: str, key_name: str, stat: str) -> str:
    return (
        DERIVED_STAT_TEMPLATES[stat][0].format(c=column, k=key_name)
        if stat in DERIVED_STAT_TEMPLATES
        else f"{column}_{key_name}_{stat}"
    )
