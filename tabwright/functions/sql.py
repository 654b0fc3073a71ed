"""Helpers for safely building Spark SQL expressions.

Feature blocks have hundreds of columns. Passing each expression to Spark as a SQL string takes one JVM call,
whereas building it from ``Column`` objects takes one call per operation.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

ZERO_TOLERANCE = 1e-9


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier. Derived feature names can contain ``&``, ``*`` and ``.``."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    return [quote(name) for name in names]


def literal(value: object) -> str:
    """Format ``None``, a boolean, a number, a string, or a list or tuple of these as a SQL literal."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return (
                f"{float(value)!r}D" if math.isfinite(value) else f"DOUBLE('{value}')"
            )
        case str():
            return (
                "'"
                + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
                + "'"
            )
        case list() | tuple():
            return array(literal(item) for item in value)
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def array(exprs: Iterable[str]) -> str:
    return f"array({', '.join(exprs)})"


def struct(exprs: Iterable[str]) -> str:
    """Return SQL for a struct with fields ``f0``, ``f1``, etc. Structs compare field by field, nulls first."""
    return f"struct({', '.join(f'{expr} AS f{i}' for i, expr in enumerate(exprs))})"


def snap_to_zero(value: str, tolerance: float = ZERO_TOLERANCE) -> str:
    """Return SQL that replaces magnitudes below ``tolerance`` with 0 to remove floating-point noise."""
    return f"IF(abs({value}) < {literal(tolerance)}, 0D, {value})"


def stable_sum(value: str) -> str:
    """Return a numerically stable SQL sum that preserves small differences between values with a large offset.

    The leading 24 bits of such values sum exactly, so only the small remainders accumulate rounding error.
    """
    high_part = f"DOUBLE(FLOAT({value}))"
    return f"nanvl(sum({high_part}) + sum({value} - {high_part}), sum({value}))"


def mean(value: str, weight: str = "1") -> str:
    """Return a SQL aggregate for the weighted mean of non-null values, exact when they are all equal.

    A rounding error in the last bit could otherwise put the mean on the wrong side of a split at that value.
    """
    x = f"DOUBLE({value})"
    weighted_mean = f"try_divide(sum(({weight}) * {x}), sum({weight}) FILTER (WHERE {x} IS NOT NULL))"
    return f"IF(min({x}) = max({x}), min({x}), {weighted_mean})"


def weighted_sum_of_squares(value: str, weight: str) -> str:
    """Return a SQL aggregate for the sum of ``weight * (value - weighted mean)^2``.

    Spark has no weighted variance, and raw sums of squares lose precision when values have a large offset.
    The sum equals ``k * (cov(w*x, x) - mean * cov(w, x))`` over k rows, and Spark's covariance is numerically stable.
    """
    x, w = f"({value})", f"DOUBLE({weight})"
    weighted_mean = (
        f"try_divide(sum({w} * {x}), sum({w}) FILTER (WHERE {x} IS NOT NULL))"
    )
    return f"(count({x}) * (covar_pop({w} * {x}, {x}) - {weighted_mean} * covar_pop({w}, {x})))"
