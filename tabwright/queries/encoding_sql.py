"""DuckDB definitions of the queries in ``encoding``."""

from itertools import combinations

from tabwright.queries.inputs_sql import (
    CATEGORICAL,
    NAN_TO_NULL,
    PASSENGERS_CTES,
    format_each,
    ordinal_code_sql,
)


def crossed(columns: tuple[str, ...]) -> str:
    return format_each("coalesce({0}::VARCHAR, 'nan')", columns, " || '&' || ")


def _unpivot_sql(columns: tuple[str, ...], table: str) -> str:
    """Build a query that unpivots non-null values, with keys to sort numbers numerically and strings lexically."""
    return " UNION ALL ".join(
        f"""SELECT dataset, passenger_id, {i} AS column_no, '{c}' AS column_name, {c}::VARCHAR AS category,
            {"0" if c in ("sex", "embarked") else c} AS number FROM {table} WHERE {c} IS NOT NULL"""
        for i, c in enumerate(columns)
    )


ORDINAL_ENCODE = f"""
WITH {PASSENGERS_CTES}
SELECT dataset, passenger_id, {", ".join(f"{ordinal_code_sql(c)} AS {c}_code" for c in ("sibsp", "parch", "embarked", "ticket"))}
FROM everyone"""

ONE_HOT_ENCODE = f"""
WITH {PASSENGERS_CTES},
known AS (SELECT * REPLACE (if(sex IN ('female', 'male'), sex, NULL) AS sex) FROM everyone),
long AS ({_unpivot_sql(CATEGORICAL, "known")}),
vocabulary AS (
    SELECT *, count(*) OVER (PARTITION BY column_no) AS size,
        row_number() OVER (PARTITION BY column_no ORDER BY number, category) AS place
    FROM (SELECT DISTINCT column_no, column_name, category, number FROM long WHERE dataset = 'train')
),
indicators AS (
    SELECT column_no, category, if(size = 2, column_name, column_name || '_' || category) AS name,
        (row_number() OVER (ORDER BY column_no, place) - 1)::INT AS at_position
    FROM vocabulary WHERE size <> 2 OR place = 2
),
hot AS (
    SELECT dataset, passenger_id, list(at_position ORDER BY at_position) AS positions,
        list(name ORDER BY at_position) AS names
    FROM long JOIN indicators USING (column_no, category) GROUP BY ALL
)
SELECT dataset, passenger_id, (SELECT count(*) FROM indicators)::INT AS width,
    coalesce(positions, []) AS hot_positions, coalesce(names, []) AS hot_names
FROM everyone LEFT JOIN hot USING (dataset, passenger_id)"""

ALIGN_COLUMNS = f"""
WITH {PASSENGERS_CTES},
own AS (
    SELECT DISTINCT dataset, column_no, number, column_name || '_' || category AS name
    FROM ({_unpivot_sql(("parch", "embarked"), "everyone")})
),
wider AS (SELECT dataset FROM own GROUP BY 1 ORDER BY count(*) DESC, dataset DESC LIMIT 1),
aligned AS (
    SELECT coalesce(list(name ORDER BY in_wider DESC, column_no, number, name), []) AS names
    FROM (SELECT column_no, number, name, bool_or(dataset IN (FROM wider)) AS in_wider FROM own GROUP BY 1, 2, 3)
)
SELECT dataset, passenger_id,
    [coalesce(name IN ('parch_' || parch, 'embarked_' || embarked), false)::INT FOR name IN names] AS cells,
    (len(names) - (SELECT count(*) FROM own WHERE own.dataset = everyone.dataset))::INT AS n_padded
FROM everyone, aligned"""

CROSS_PAIRS = f"""
SELECT passenger_id, {", ".join(f"{crossed(pair)} AS {'_'.join(pair)}" for pair in combinations(CATEGORICAL, 2))}
FROM passengers_train"""

_PAIR_NAMES = " UNION ALL ".join(
    f"SELECT dataset, passenger_id, {i} AS pair_no, '{'&'.join(pair)}_' || {crossed(pair)} AS name FROM everyone"
    for i, pair in enumerate(combinations(CATEGORICAL, 2))
)
CROSS_PAIRS_ONE_HOT = f"""
WITH {PASSENGERS_CTES},
long AS ({_PAIR_NAMES}),
indicators AS (
    SELECT *, (row_number() OVER (ORDER BY pair_no, name) - 1)::INT AS at_position
    FROM (SELECT DISTINCT pair_no, name FROM long WHERE dataset = 'train')
)
SELECT dataset, passenger_id, (SELECT count(*) FROM indicators)::INT AS width,
    coalesce(list(at_position ORDER BY pair_no) FILTER (at_position >= 0), []) AS hot_positions,
    coalesce(list(name ORDER BY pair_no) FILTER (at_position >= 0), []) AS hot_names
FROM long LEFT JOIN indicators USING (pair_no, name) GROUP BY dataset, passenger_id"""

CROSS_MULTI = f"""
SELECT passenger_id, crossed, (count(DISTINCT crossed) OVER ())::INT AS width,
    (dense_rank() OVER (ORDER BY crossed) - 1)::INT AS hot_position, '{"&".join(CATEGORICAL)}_' || crossed AS hot_name
FROM (SELECT passenger_id, {crossed(CATEGORICAL)} AS crossed FROM passengers_train)"""

POLYNOMIAL_PAIRS = "\nUNION ALL ".join(
    f"""SELECT row_id, '{a}**{d - i}*{b}**{i}' AS feature, {NAN_TO_NULL.format("term")} AS term_value
    FROM (SELECT row_id, power({a}, {d - i}) * power({b}, {i}) AS term FROM (
        SELECT row_id, coalesce({a}, 'NaN') AS {a}, coalesce({b}, 'NaN') AS {b} FROM feature_rows))"""
    for a, b in combinations(("f56", "f57", "f58"), 2)
    for d in (2, 3)
    for i in range(d + 1)
)
