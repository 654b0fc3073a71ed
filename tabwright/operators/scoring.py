"""Univariate feature scores against a class label. Each feature is scored on the rows where it is not null.

The aggregates operate on *cells*: a ``value`` with per-class counts ``n0``, ``n1``, ... A single row is a cell with
one count set to 1, and a low-cardinality feature reduces to a few cells regardless of the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabwright.functions.distributions import chi2_tail, f_tail
from tabwright.functions.sql import (
    stable_sum,
    literal,
    quote,
    snap_to_zero,
    weighted_sum_of_squares,
)
from tabwright.operators.reshape import (
    COLUMN_INDEX,
    aggregate,
    melt_numbers,
    attach_column_names,
    with_columns,
)

BINARY_CLASSES = (0, 1)
ALPHA = 0.01
# The variance of an indicator that is set in 1% of the rows.
MIN_VARIANCE = 0.0099

_ZERO_TOLERANCE = 1e-12


def count_column_names(classes: Sequence[object] = BINARY_CLASSES) -> list[str]:
    return [f"n{i}" for i in range(len(classes))]


def class_weight_exprs(
    label: str, classes: Sequence[object] = BINARY_CLASSES, weight: str = "1L"
) -> dict[str, str]:
    """Map each count column to SQL that yields the frequency ``weight`` for rows of that class, and 0 otherwise.

    A null label belongs to no class; any other label outside ``classes`` raises an error.
    """
    label_sql = quote(label)
    error_sql = (
        f"raise_error({literal(f'{label} has a value other than {list(classes)}')})"
    )
    validated_label = f"IF({label_sql} NOT IN ({', '.join(map(literal, classes))}), {error_sql}, {label_sql})"
    return {
        name: f"IF({validated_label} <=> {literal(c)}, {weight}, 0L)"
        for name, c in zip(count_column_names(classes), classes)
    }


def class_count_aggregates(label: str, weight: str = "1L") -> dict[str, str]:
    """Return SQL aggregates that count the rows of each class (``n0``, ``n1``) and the unlabelled rows."""
    agg_exprs = {
        name: f"sum({expr})"
        for name, expr in class_weight_exprs(label, weight=weight).items()
    }
    return agg_exprs | {
        "n_unlabelled": f"sum(IF({quote(label)} IS NULL, {weight}, 0L))"
    }


def _melt_with_class_weights(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    classes: Sequence[object],
    gaps: bool = False,
    weight: str = "1L",
) -> DataFrame:
    weight_exprs = class_weight_exprs(label, classes, weight)
    labelled_df = df.filter(f"{quote(label)} IS NOT NULL")
    long_df = melt_numbers(
        labelled_df,
        columns,
        *(f"{expr} AS {name}" for name, expr in weight_exprs.items()),
    )
    return long_df if gaps else long_df.filter("value IS NOT NULL")


def aggregate_value_cells(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    classes: Sequence[object] = BINARY_CLASSES,
    gaps: bool = False,
    weight: str = "1L",
) -> DataFrame:
    """Return one cell ``(_column, value, n0, n1, ...)`` per distinct value of each column, including null if ``gaps``."""
    agg_exprs = {name: f"sum({name})" for name in count_column_names(classes)}
    return aggregate(
        _melt_with_class_weights(df, columns, label, classes, gaps, weight),
        [COLUMN_INDEX, "value"],
        agg_exprs,
    )


def cell_variance(count_columns: Sequence[str]) -> str:
    """Return a SQL aggregate for the population variance, which is exactly 0 for a constant feature."""
    n = " + ".join(count_columns)
    return f"IF(min(value) = max(value), 0D, try_divide({weighted_sum_of_squares('value', n)}, sum({n})))"


def cell_chi2(count_columns: Sequence[str]) -> str:
    """Return a SQL aggregate for the chi-squared statistic of per-class feature sums against class frequencies.

    This is not a contingency-table test. The result is null if a value is negative, the total is 0 or a class is absent.
    """
    observed = {name: stable_sum(f"value * {name}") for name in count_columns}
    overall_mean = (
        f"try_divide({' + '.join(observed.values())}, sum({' + '.join(count_columns)}))"
    )
    terms = " + ".join(
        f"try_divide(pow({observed[c]} - {overall_mean} * sum({c}), 2), {overall_mean} * sum({c}))"
        for c in count_columns
    )
    return f"IF(min(value) < 0, NULL, {terms})"


def cell_mutual_information(count_columns: Sequence[str]) -> str:
    """Return a SQL aggregate for mutual information with the label, in nats. Requires one cell per distinct value."""
    n = " + ".join(count_columns)
    conditional_terms = " + ".join(
        f"coalesce({c} * ln(try_divide({c}, {n})), 0)" for c in count_columns
    )
    marginal_terms = " + ".join(
        f"coalesce(sum({c}) * ln(try_divide(sum({c}), sum({n}))), 0)"
        for c in count_columns
    )
    return snap_to_zero(
        f"try_divide(sum({conditional_terms}) - ({marginal_terms}), sum({n}))",
        _ZERO_TOLERANCE,
    )


def exceeds_variance(variance: str, threshold: float = MIN_VARIANCE) -> str:
    """Return a SQL predicate for a variance exceeding the threshold by more than floating-point error; never null."""
    return f"coalesce({variance} > {literal(threshold * (1 + _ZERO_TOLERANCE))}, false)"


def chi2_p_value(chi2: str, classes: Sequence[object] = BINARY_CLASSES) -> str:
    return chi2_tail(chi2, str(len(classes) - 1))


def _add_significance(scores_df: DataFrame, p_value: str, alpha: float) -> DataFrame:
    exprs = {
        "p_value": snap_to_zero("p_value", _ZERO_TOLERANCE),
        "significant": f"coalesce(p_value < {alpha}D, false)",
    }
    return with_columns(with_columns(scores_df, {"p_value": p_value}), exprs)


def variance_scores(
    df: DataFrame, columns: Sequence[str], threshold: float = MIN_VARIANCE
) -> DataFrame:
    """Return each feature's population ``variance``, whether it ``varies``, and whether it ``passes`` the threshold."""
    agg_exprs = {
        "variance": "IF(min(value) = max(value), 0D, var_pop(value))",
        "varies": "min(value) < max(value)",
    }
    scores_df = attach_column_names(
        aggregate(melt_numbers(df, columns), [COLUMN_INDEX], agg_exprs), columns
    )
    return scores_df.selectExpr(
        "feature",
        "variance",
        "coalesce(varies, false) AS varies",
        f"{exceeds_variance('variance', threshold)} AS passes",
    )


def chi2_scores(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    classes: Sequence[object] = BINARY_CLASSES,
    alpha: float = ALPHA,
) -> DataFrame:
    """Return each feature's ``chi2`` (see ``cell_chi2``), its ``p_value``, and whether it is ``significant``."""
    count_columns = count_column_names(classes)
    agg_exprs = {
        "n_rows": f"sum({' + '.join(count_columns)})",
        "chi2": cell_chi2(count_columns),
        "has_negative": "min(value) < 0",
    }
    scores_df = attach_column_names(
        aggregate(
            _melt_with_class_weights(df, columns, label, classes),
            [COLUMN_INDEX],
            agg_exprs,
        ),
        columns,
    )
    return _add_significance(
        scores_df, chi2_p_value("chi2", classes), alpha
    ).selectExpr(
        "feature",
        "coalesce(n_rows, 0) AS n_rows",
        "chi2",
        "p_value",
        "coalesce(has_negative, false) AS has_negative",
        "significant",
    )


def mutual_information(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    classes: Sequence[object] = BINARY_CLASSES,
) -> DataFrame:
    """Return each feature's ``mi`` with the label, in nats, treating its ``n_values`` distinct values as categories."""
    count_columns = count_column_names(classes)
    agg_exprs = {
        "n_rows": f"sum({' + '.join(count_columns)})",
        "n_values": "count(1)",
        "mi": cell_mutual_information(count_columns),
    }
    scores_df = attach_column_names(
        aggregate(
            aggregate_value_cells(df, columns, label, classes),
            [COLUMN_INDEX],
            agg_exprs,
        ),
        columns,
    )
    return scores_df.selectExpr(
        "feature",
        "coalesce(n_rows, 0) AS n_rows",
        "coalesce(n_values, 0) AS n_values",
        "mi",
    )


def _anova_from_moments(moments_df: DataFrame, alpha: float) -> DataFrame:
    """Run the F-test on per-class ``(_column, n, mean, squares)``. F is null with one class or no within-class variance."""
    agg_exprs = {
        "n_rows": "sum(n)",
        "n_classes": "INT(count(1))",
        "between": f"greatest({weighted_sum_of_squares('mean', 'n')}, 0D)",
        "within": "sum(squares)",
    }
    f_score = "try_divide(try_divide(between, n_classes - 1), try_divide(within, n_rows - n_classes))"
    scores_df = aggregate(moments_df, [COLUMN_INDEX], agg_exprs).selectExpr(
        COLUMN_INDEX, "n_rows", "n_classes", f"{f_score} AS f_score"
    )
    return _add_significance(
        scores_df, f_tail("f_score", "n_classes - 1", "n_rows - n_classes"), alpha
    )


def _anova_from_rows(long_df: DataFrame, alpha: float) -> DataFrame:
    moments = {
        "n": "count(1)",
        "mean": f"{stable_sum('value')} / count(1)",
        "squares": "IF(min(value) = max(value), 0D, count(1) * var_pop(value))",
    }
    return _anova_from_moments(
        aggregate(
            long_df.filter("value IS NOT NULL AND label IS NOT NULL"),
            [COLUMN_INDEX, "label"],
            moments,
        ),
        alpha,
    )


def anova_from_cells(
    cells_df: DataFrame, count_columns: Sequence[str], alpha: float = ALPHA
) -> DataFrame:
    """Run a one-way ANOVA on cells, returning ``(_column, n_rows, n_classes, f_score, p_value, significant)``."""
    long_df = cells_df.selectExpr(
        COLUMN_INDEX,
        "value",
        f"posexplode(array({', '.join(count_columns)})) AS (label, w)",
    ).filter("w > 0")
    moments = {
        "n": "sum(w)",
        "mean": f"{stable_sum('w * value')} / sum(w)",
        "squares": f"IF(min(value) = max(value), 0D, {weighted_sum_of_squares('value', 'w')})",
    }
    return _anova_from_moments(
        aggregate(long_df, [COLUMN_INDEX, "label"], moments), alpha
    )


def anova_scores(
    df: DataFrame, columns: Sequence[str], label: str, alpha: float = ALPHA
) -> DataFrame:
    """Run a one-way ANOVA for each feature across the label's classes. Supports any number of classes."""
    scores_df = attach_column_names(
        _anova_from_rows(melt_numbers(df, columns, f"{quote(label)} AS label"), alpha),
        columns,
    )
    return scores_df.selectExpr(
        "feature",
        "coalesce(n_rows, 0) AS n_rows",
        "f_score",
        "p_value",
        "coalesce(significant, false) AS significant",
    )


def anova_vector_scores(
    df: DataFrame, vector_column: str, label: str, alpha: float = ALPHA
) -> DataFrame:
    """Like ``anova_scores`` for each position (``dimension``) of an array column, skipping non-finite elements."""
    long_df = df.selectExpr(
        f"{quote(label)} AS label",
        f"posexplode({quote(vector_column)}) AS ({COLUMN_INDEX}, element)",
    )
    finite_df = long_df.selectExpr(
        COLUMN_INDEX, "label", "DOUBLE(element) AS value"
    ).filter("abs(value) < DOUBLE('inf')")
    return _anova_from_rows(finite_df, alpha).withColumnRenamed(
        COLUMN_INDEX, "dimension"
    )
