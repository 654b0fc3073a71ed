"""DuckDB definitions of the queries in ``profiling``."""

from tabwright.queries.inputs_sql import (
    CATEGORICAL,
    CELLS_CTE,
    PASSENGERS_CTES,
    PORT_CODE,
    SEX_CODE,
    correlation,
    hot_deck_sql,
    union,
)

_CATEGORY_COLUMNS = ("pclass", "sex", "sibsp", "parch", "ticket", "cabin", "embarked")
_ROLES = {
    **dict.fromkeys(("passenger_id", "full_name", "ticket", "cabin"), "discarded"),
    **dict.fromkeys(CATEGORICAL, "categorical"),
    **dict.fromkeys(("age", "fare"), "numeric"),
    "survived": "label",
}


def _build_column_profile_sql(column: str, role: str) -> str:
    expr = "(" + {"sex": SEX_CODE, "embarked": PORT_CODE}.get(column, column) + ")"
    stats_sql = f"stddev_pop({expr}) AS std, count(*) FILTER ({expr} < 0) AS n_negative, {correlation(expr, 'age')} AS age_corr"
    null_stats_sql = (
        "NULL::DOUBLE AS std, NULL::BIGINT AS n_negative, NULL::DOUBLE AS age_corr"
    )
    return f"""
    SELECT '{column}' AS column_name, '{role}' AS column_role, count({column}) AS n_present,
        count({column}) / nullif(count(*), 0) AS share_present, count(DISTINCT {column}) AS n_distinct,
        {stats_sql if role in ("categorical", "numeric") else null_stats_sql}
    FROM train"""


PROFILE_TRAINING_TABLE = f"WITH {PASSENGERS_CTES} " + " UNION ALL ".join(
    _build_column_profile_sql(*item) for item in _ROLES.items()
)

PROFILE_FEATURE_COLUMNS = f"""
WITH {CELLS_CTE}
SELECT feature, count(x) AS n_present, count(x) / count(*) AS share_present, avg(x) AS mean, stddev_pop(x) AS std,
    min(x) AS min_value, max(x) AS max_value
FROM cells GROUP BY feature"""

DISTINCT_VALUES = union(
    "SELECT '{0}' AS column_name, {0}::VARCHAR AS category, count(*) AS n_rows FROM passengers_train GROUP BY {0}",
    _CATEGORY_COLUMNS,
)

UNSEEN_CATEGORY_REPORT = union(
    """SELECT '{0}' AS column_name, {0}::VARCHAR AS category, count(*) AS n_rows,
        min(passenger_id) AS first_passenger_id
    FROM passengers_test ANTI JOIN passengers_train USING ({0}) WHERE {0} IS NOT NULL GROUP BY {0}""",
    _CATEGORY_COLUMNS,
)

FIND_NEGATIVE_CELLS = (
    f"WITH {CELLS_CTE} SELECT row_id, feature, x AS cell_value FROM cells WHERE x < 0"
)

HISTOGRAM_BEFORE_AFTER_FILL = f"""
WITH {PASSENGERS_CTES},
ages AS (
    SELECT 'original' AS series, age FROM train
    UNION ALL SELECT 'filled', {hot_deck_sql("age", "pclass DESC NULLS LAST, passenger_id")} FROM train
),
span AS (SELECT if(min(age) = max(age), 0.5, 0) AS pad, min(age) - pad AS low, max(age) + pad AS high FROM train),
bins AS (
    SELECT bin::INT AS bin, low + bin * (high - low) / 10 AS lower_edge,
        if(bin = 9, high, low + (bin + 1) * (high - low) / 10) AS upper_edge
    FROM span, range(10) numbers(bin) WHERE low IS NOT NULL
)
SELECT series, bin, lower_edge, upper_edge,
    count(*) FILTER (age >= lower_edge AND (age < upper_edge OR bin = 9)) AS n_rows
FROM ages, bins GROUP BY ALL"""

CORRELATION_MATRIX = f"""
WITH {CELLS_CTE}
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS n_rows, {correlation("a.x", "b.x")} AS r
FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.feature <= b.feature GROUP BY 1, 2"""

RANK_CORRELATIONS = f"""
WITH {CELLS_CTE}
SELECT feature, r, (row_number() OVER (ORDER BY round(r, 9) DESC NULLS LAST, feature))::INT AS signed_place,
    (row_number() OVER (ORDER BY round(abs(r), 9) DESC NULLS LAST, feature))::INT AS absolute_place
FROM (SELECT feature, {correlation("x", "survived")} AS r FROM cells GROUP BY feature)"""
