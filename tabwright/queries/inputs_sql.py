"""DuckDB SQL fragments shared by multiple query definitions."""

from __future__ import annotations

from collections.abc import Iterable

CATEGORICAL = ("pclass", "sex", "sibsp", "parch", "embarked")

# Chi-squared critical value at a significance level of 0.01 with one degree of freedom.
CHI2_CRITICAL = "6.6348966010212145"

SEX_CODE = "CASE sex WHEN 'female' THEN 0 WHEN 'male' THEN 1 END"
PORT_CODE = "CASE embarked WHEN 'C' THEN 0 WHEN 'Q' THEN 1 WHEN 'S' THEN 2 END"

# Detect NaN via a string cast: DuckDB relies on Parquet statistics, which omit NaN, and optimises isnan() away.
NAN_TO_NULL = "if({0}::VARCHAR LIKE '%nan', NULL, {0})"

# Passenger CTEs with NaN replaced by null: `train`, `test` and their union, `everyone`.
_AGE_FARE_NAN_TO_NULL = (
    f"{NAN_TO_NULL.format('age')} AS age, {NAN_TO_NULL.format('fare')} AS fare"
)
PASSENGERS_CTES = f"""
train AS (SELECT * REPLACE ({_AGE_FARE_NAN_TO_NULL}) FROM passengers_train),
test AS (SELECT * REPLACE ({_AGE_FARE_NAN_TO_NULL}) FROM passengers_test),
everyone AS (SELECT 'train' AS dataset, * FROM train UNION ALL BY NAME SELECT 'test' AS dataset, * FROM test)"""

# The `cells` CTE unpivots feature_rows to (row_id, survived, feature, x), with NaN replaced by null.
CELLS_CTE = f"""
cells AS (
    SELECT row_id, survived, feature, {NAN_TO_NULL.format("x")} AS x
    FROM feature_rows UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('^f[0-9]+$')))
)"""

METRIC_EXPRS = """(tp + tn) / nullif(tn + fp + fn + tp, 0) AS acc, tp / nullif(tp + fp, 0) AS pre,
    tp / nullif(tp + fn, 0) AS rec, tn / nullif(tn + fp, 0) AS spe, 2 * pre * rec / nullif(pre + rec, 0) AS f1"""


def confusion(prediction_expr: str) -> str:
    cells = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    return ", ".join(
        f"count(*) FILTER (survived = {actual} AND {prediction_expr} = {predicted}) AS {cell}"
        for cell, (actual, predicted) in cells.items()
    )


def format_each(template: str, names: Iterable[object], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def union(template: str, names: Iterable[object]) -> str:
    return format_each(template, names, "\nUNION ALL ")


def snap_to_zero(expr: str, tolerance: str = "1e-9") -> str:
    return f"CASE WHEN abs({expr}) < {tolerance} THEN 0 ELSE {expr} END"


def correlation(a: str, b: str) -> str:
    non_null_filter = f"FILTER ({a} IS NOT NULL AND {b} IS NOT NULL)"
    has_variance = f"min({a}) {non_null_filter} < max({a}) {non_null_filter} AND min({b}) {non_null_filter} < max({b}) {non_null_filter}"
    return f"CASE WHEN {has_variance} THEN {snap_to_zero(f'corr({a}, {b})')} END"


def statistic(stat: str, expr: str) -> str:
    """Build the aggregate expression for ``stat``. Skewness uses mean-centred values for numerical stability."""
    sum_cubed_deviations = (
        f"list_sum([power(v - avg({expr}), 3) FOR v IN list({expr})])"
    )
    skew = f"count({expr}) * {sum_cubed_deviations} / ((count({expr}) - 1) * (count({expr}) - 2) * power(stddev_samp({expr}), 3))"
    return {
        "mean": f"avg({expr})",
        "var": f"var_samp({expr})",
        "max": f"max({expr})::DOUBLE",
        "min": f"min({expr})::DOUBLE",
        "skew": f"CASE WHEN count({expr}) < 3 THEN NULL WHEN min({expr}) = max({expr}) THEN 0 ELSE {snap_to_zero(skew)} END",
        "median": f"quantile_cont({expr}::DOUBLE, 0.5)",
        "q1": f"quantile_cont({expr}::DOUBLE, 0.25)",
        "q2": f"quantile_cont({expr}::DOUBLE, 0.75)",
        "count": f"count({expr})",
        "nunique": f"count(DISTINCT {expr})",
    }[stat]


NUMERIC_STATS = ("mean", "var", "max", "min", "skew", "median", "q1", "q2")
CATEGORICAL_STATS = (
    "mean",
    "var",
    "max",
    "min",
    "median",
    "q1",
    "q2",
    "count",
    "nunique",
)


def statistics(stats: Iterable[str], expr: str, alias_template: str = "{}") -> str:
    return ",\n".join(
        f'{statistic(stat, expr)} AS "{alias_template.format(stat)}"' for stat in stats
    )


def age_or_fare_bin(column: str, default: str) -> str:
    low = f"(SELECT min({column}) FROM train)"
    high = f"(SELECT max({column}) FROM train)"
    bin_index = format_each(
        f"({column} > {low} + {{0}} * ({high} - {low}) / 5)::INT", range(1, 5), " + "
    )
    return f"CASE WHEN {column} BETWEEN {low} AND {high} THEN if({low} = {high}, 2, {bin_index}) ELSE {default} END"


def mode(column: str, table: str = "train") -> str:
    return f"(SELECT {column} FROM {table} WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


def hot_deck_sql(expr: str, order_by: str) -> str:
    """Build SQL that forward-fills ``expr`` and backfills leading nulls with the first non-null value."""
    return f"""coalesce(
        last_value({expr} IGNORE NULLS) OVER (ORDER BY {order_by} ROWS UNBOUNDED PRECEDING),
        first_value({expr} IGNORE NULLS) OVER (ORDER BY {order_by} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))"""


def ordinal_code_sql(column: str, table: str = "train") -> str:
    """Build a subquery that maps ``column`` to its zero-based index among the sorted distinct values in ``table``."""
    vocabulary_sql = f"SELECT {column} AS v, row_number() OVER (ORDER BY {column}) - 1 AS r FROM {table} WHERE {column} IS NOT NULL GROUP BY 1"
    return f"(SELECT r FROM ({vocabulary_sql}) WHERE v = {column})"


def chi2(expr: str) -> str:
    """Build an aggregate expression for the chi-squared statistic of the per-class sums of ``expr``."""
    expected = (
        f"(sum({expr}) * count({expr}) FILTER (survived = {{0}}) / count({expr}))"
    )
    terms = format_each(
        f"power(sum({expr}) FILTER (survived = {{0}}) - {expected}, 2) / nullif({expected}, 0)",
        (0, 1),
        " + ",
    )
    return f"CASE WHEN min({expr}) >= 0 THEN {terms} END"


def build_mutual_information_sql(table: str) -> str:
    """Build a mutual information query that returns (feature, mi) from a table of (feature, x, survived)."""
    return f"""
    SELECT feature, {snap_to_zero("sum(n / total * ln(n * total / (of_x * of_class)))", "1e-12")} AS mi
    FROM (
        SELECT feature, count(*)::DOUBLE AS n, sum(count(*)) OVER (PARTITION BY feature) AS total,
            sum(count(*)) OVER (PARTITION BY feature, x) AS of_x,
            sum(count(*)) OVER (PARTITION BY feature, survived) AS of_class
        FROM {table} WHERE x IS NOT NULL GROUP BY feature, x, survived
    ) GROUP BY feature"""
