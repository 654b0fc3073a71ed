"""Row-level derived features: recoded values, feature crosses and polynomial terms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from tabwright.functions.sql import literal, quote

CROSS_SEPARATOR = "&"
MISSING_TEXT = "nan"


def recode(column: str, codes: Mapping[str, int], keep_unlisted: bool = False) -> str:
    """Map values to codes. Unmapped values become null; ``keep_unlisted`` preserves them and emits string codes."""
    when_clauses = " ".join(
        f"WHEN {literal(value)} THEN {literal(str(code) if keep_unlisted else code)}"
        for value, code in codes.items()
    )
    return f"CASE {quote(column)} {when_clauses} ELSE {quote(column) if keep_unlisted else 'NULL'} END"


def cross_name(columns: Sequence[str]) -> str:
    return CROSS_SEPARATOR.join(columns)


def cross(columns: Sequence[str]) -> str:
    """Return SQL that concatenates columns into a feature cross such as ``3&male``. Nulls become ``nan``."""
    parts = ", ".join(
        f"coalesce(STRING({quote(column)}), {literal(MISSING_TEXT)})"
        for column in columns
    )
    return f"concat_ws({literal(CROSS_SEPARATOR)}, {parts})"


def build_crosses(columns: Sequence[str], size: int = 2) -> dict[str, str]:
    """Return SQL for every feature cross of ``size`` columns, keyed by feature name."""
    return {
        cross_name(cross_cols): cross(cross_cols)
        for cross_cols in combinations(columns, size)
    }


def cross_indicator(column_types: Mapping[str, str], cross_value: str) -> str:
    """Return a 0/1 SQL indicator for ``cross_value``, comparing numeric columns directly to avoid building strings."""
    values = (
        None if token == MISSING_TEXT else token
        for token in cross_value.split(CROSS_SEPARATOR)
    )
    predicates = (
        f"{quote(column)} <=> CAST({literal(value)} AS {sql_type})"
        for (column, sql_type), value in zip(column_types.items(), values, strict=True)
    )
    return f"INT({' AND '.join(predicates)})"


def build_polynomial_terms(columns: Sequence[str], degree: int) -> dict[str, str]:
    """Return SQL for every pairwise product ``a**i*b**j`` with ``2 <= i + j <= degree``, keyed by feature name.

    A column with exponent 0 is omitted from the product, so its missing values do not propagate to the term.
    """
    terms = {}
    for a, b in combinations(columns, 2):
        for total_degree in range(2, degree + 1):
            for power in range(total_degree + 1):
                factors = [a] * (total_degree - power) + [b] * power
                product = " * ".join(f"DOUBLE({quote(factor)})" for factor in factors)
                terms[f"{a}**{total_degree - power}*{b}**{power}"] = (
                    f"nanvl({product}, NULL)"
                )
    return terms
