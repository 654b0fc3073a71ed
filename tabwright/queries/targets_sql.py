"""DuckDB definitions of the queries in ``targets``."""

from tabwright.queries.inputs_sql import (
    CATEGORICAL,
    CATEGORICAL_STATS,
    NUMERIC_STATS,
    PASSENGERS_CTES,
    PORT_CODE,
    SEX_CODE,
    correlation,
    format_each,
    statistics,
    union,
)

_FOLD_CTES = f"{PASSENGERS_CTES}, folded AS (SELECT *, ((passenger_id % 5 + 5) % 5)::INT AS fold FROM train)"


def _build_oof_encoding_sql(keys: str, aggregates: str, table: str = "folded") -> str:
    """Build a query that joins each row of ``table`` to the out-of-fold aggregates for its key."""
    return f"""
    SELECT * FROM {table} LEFT JOIN (
        SELECT {keys}, held::INT AS fold, {aggregates}
        FROM {table} t JOIN range(5) numbers(held) ON t.fold <> held GROUP BY {keys}, held
    ) USING ({keys}, fold)"""


_TICKET_ENCODING = _build_oof_encoding_sql(
    "ticket", statistics(CATEGORICAL_STATS, "survived", "{}_kfold")
)

TARGET_ENCODE_OOF = f"WITH {_FOLD_CTES} SELECT passenger_id, fold, COLUMNS('_kfold$') FROM ({_TICKET_ENCODING})"

TARGET_ENCODE_APPLY = f"""
WITH {_FOLD_CTES}, averages AS (SELECT ticket, avg(COLUMNS('_kfold$')) FROM ({_TICKET_ENCODING}) GROUP BY ticket)
SELECT passenger_id, COLUMNS('_kfold$') FROM test LEFT JOIN averages USING (ticket)"""

_KEYS = "pclass, sex, sibsp, embarked"
TARGET_ENCODE_MULTI = f"""
WITH {_FOLD_CTES},
encoded AS ({_build_oof_encoding_sql(_KEYS, statistics(("mean", "var", "count"), "survived", "{}_kfold"))}),
averages AS (SELECT {_KEYS}, avg(COLUMNS('_kfold$')) FROM encoded GROUP BY {_KEYS})
SELECT 'train' AS dataset, passenger_id, mean_kfold, var_kfold, count_kfold::DOUBLE AS count_kfold FROM encoded
UNION ALL SELECT 'test', passenger_id, COLUMNS('_kfold$') FROM test LEFT JOIN averages USING ({_KEYS})"""

TARGET_ENCODE_NUMERIC = f"""
WITH {_FOLD_CTES}
SELECT passenger_id, fold, COLUMNS('_kfold$') FROM ({_build_oof_encoding_sql("sibsp", statistics(NUMERIC_STATS, "fare", "{}_kfold"))})"""

# In the column aliases below, @ is a placeholder for the key column name.
TARGET_ENCODE_SWEEP = f"""
WITH {_FOLD_CTES},
coded AS (SELECT * REPLACE ({SEX_CODE} AS sex, {PORT_CODE} AS embarked) FROM folded),
stacked AS (
    {union("SELECT '{0}' AS key_column, {0} AS k, fold, survived FROM coded WHERE k IS NOT NULL", CATEGORICAL)}
),
encoded AS (
    SELECT * EXCLUDE (survived), count(*) AS n
    FROM ({_build_oof_encoding_sql("key_column, k", statistics(CATEGORICAL_STATS, "survived"), "stacked")}) GROUP BY ALL
),
named AS (
    SELECT key_column, k, fold, n, {format_each('"{0}"::DOUBLE AS "survived_@_{0}"', CATEGORICAL_STATS)},
        k / (mean + 1e-5) AS "survived_dive1_survived_@_mean",
            k / (median + 1e-5) AS "survived_dive2_survived_@_median",
        k - mean AS "survived_minus1_survived_@_mean", k - median AS "survived_minus2_survived_@_median",
        (k - mean) / (sqrt(var) + 1e-5) AS "survived_norm_@", q2 - q1 AS "survived_gap_@",
        median - mean AS "survived_mag1_@", median / (mean + 1e-5) AS "survived_mag2_@",
        sqrt(var) / (mean + 1e-5) AS "survived_cv_@"
    FROM encoded
)
SELECT key_column, k AS key_value, fold, replace(name, '@', key_column) || '_kfold' AS feature, train_value,
    sum(n * train_value) OVER own / sum(n) FILTER (train_value IS NOT NULL) OVER own AS test_value
FROM named UNPIVOT INCLUDE NULLS (train_value FOR name IN (COLUMNS('^survived_')))
WINDOW own AS (PARTITION BY key_column, k, name)"""

_UNPIVOTED_KEYS = union(
    "SELECT '{0}' AS key_column, {0}::VARCHAR AS k, fold, survived FROM folded",
    ("pclass", "sex", "embarked", "cabin", "ticket", "full_name"),
)
TARGET_LEAKAGE_CHECK = f"""
WITH {_FOLD_CTES}, stacked AS (SELECT *, avg(survived) OVER (PARTITION BY key_column, k) AS plain FROM ({_UNPIVOTED_KEYS}))
SELECT key_column, count(DISTINCT k) AS n_values, count(oof) AS n_encoded,
    {correlation("if(oof IS NULL, NULL, plain)", "survived")} AS r_plain, {correlation("oof", "survived")} AS r_oof
FROM ({_build_oof_encoding_sql("key_column, k", "avg(survived) AS oof", "stacked")}) GROUP BY key_column"""
