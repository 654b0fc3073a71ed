"""DuckDB definitions of the queries in ``cleaning``."""

from tabwright.queries.inputs_sql import (
    CELLS_CTE,
    NAN_TO_NULL,
    PASSENGERS_CTES,
    PORT_CODE,
    SEX_CODE,
    age_or_fare_bin,
    correlation,
    hot_deck_sql,
    mode,
)


def _filled(column: str, table: str) -> str:
    return f"coalesce({column}, {mode(column, table)}) AS {column}"


# The `cleaned` CTE holds the encoded and imputed base features for train and test passengers.
CLEANED_CTES = f"""{PASSENGERS_CTES},
coded AS (
    SELECT dataset, passenger_id, survived, pclass, {SEX_CODE} AS sex, {age_or_fare_bin("age", "NULL")} AS age,
        sibsp, parch, fare, {PORT_CODE} AS embarked
    FROM everyone
),
coded_train AS (
    SELECT * REPLACE ({hot_deck_sql("age", "pclass DESC NULLS LAST, passenger_id")} AS age)
    FROM coded WHERE dataset = 'train'
),
coded_test AS (
    SELECT * REPLACE (coalesce(
        age,
        (SELECT arg_max(d.age, d.passenger_id) FROM coded_train d WHERE d.pclass = coded.pclass),
        (SELECT arg_max(age, passenger_id) FROM coded_train)) AS age)
    FROM coded WHERE dataset = 'test'
),
cleaned AS MATERIALIZED (
    SELECT dataset, passenger_id, survived,
        {", ".join(_filled(c, "coded_train") for c in ("pclass", "sex", "age", "sibsp", "parch", "fare", "embarked"))}
    FROM (FROM coded_train UNION ALL FROM coded_test)
)"""

CLEAN_PASSENGERS = f"WITH {CLEANED_CTES} SELECT * FROM cleaned"

RECODE_CATEGORIES = f"""
WITH {PASSENGERS_CTES}
SELECT dataset, passenger_id, survived, pclass, coalesce(({SEX_CODE})::VARCHAR, sex) AS sex, age, sibsp, parch, fare,
    coalesce(({PORT_CODE})::VARCHAR, embarked) AS embarked
FROM everyone"""

EQUAL_WIDTH_BINS = f"""
WITH {PASSENGERS_CTES}
SELECT dataset, passenger_id, {age_or_fare_bin("age", "-1")} AS age_bin, {age_or_fare_bin("fare", "-1")} AS fare_bin
FROM everyone"""

_MODE_COLUMNS = ("sex", "age", "sibsp", "parch", "fare", "cabin", "embarked")
IMPUTE_MODE = f"""
WITH {PASSENGERS_CTES}
SELECT dataset, passenger_id, {", ".join(_filled(c, "train") for c in _MODE_COLUMNS)},
    {" + ".join(f"(everyone.{c} IS NULL AND {mode(c)} IS NOT NULL)::INT" for c in _MODE_COLUMNS)} AS n_filled
FROM everyone"""

IMPUTE_MEAN = f"""
WITH {PASSENGERS_CTES}, means AS (SELECT avg(age) AS mean_age, avg(fare) AS mean_fare FROM train)
SELECT dataset, passenger_id, coalesce(e.age, mean_age) AS age, coalesce(e.fare, mean_fare) AS fare,
    e.age IS NULL AND mean_age IS NOT NULL AS age_filled, e.fare IS NULL AND mean_fare IS NOT NULL AS fare_filled
FROM everyone e, means"""

IMPUTE_SEQUENTIAL = f"""
WITH {PASSENGERS_CTES}
SELECT passenger_id, {hot_deck_sql("t.age", "passenger_id")} AS age,
    if(t.age IS NULL, {hot_deck_sql("if(t.age IS NULL, NULL, passenger_id)", "passenger_id")}, NULL) AS donor_id
FROM train t"""

IMPUTE_FROM_DONOR = f"""
WITH {PASSENGERS_CTES},
donors AS (SELECT * FROM train WHERE age IS NOT NULL),
matched AS (
    SELECT *, (SELECT max(d.passenger_id) FROM donors d WHERE d.ticket = test.ticket) AS on_ticket,
        (SELECT max(passenger_id) FROM donors) AS overall
    FROM test
)
SELECT m.passenger_id, coalesce(m.age, d.age) AS age, if(m.age IS NULL, d.passenger_id, NULL) AS donor_id,
    CASE WHEN m.age IS NOT NULL THEN 'own' WHEN on_ticket IS NOT NULL THEN 'ticket'
        WHEN overall IS NOT NULL THEN 'last' ELSE 'none' END AS origin
FROM matched m LEFT JOIN donors d ON d.passenger_id = coalesce(on_ticket, overall)"""

AUTO_HOT_DECK_FILL = f"""
WITH {CELLS_CTE},
gappy AS (SELECT row_id, {NAN_TO_NULL.format("f61")} AS y FROM feature_rows),
chosen AS (
    SELECT feature, {correlation("x", "y")} AS r FROM cells JOIN gappy USING (row_id) WHERE feature <> 'f61'
    GROUP BY feature HAVING count(x) = count(*) AND r IS NOT NULL ORDER BY round(abs(r), 9) DESC, feature LIMIT 1
)
SELECT row_id, feature AS sort_feature, {hot_deck_sql("y", "x DESC, row_id")} AS f61,
    if(y IS NULL, {hot_deck_sql("if(y IS NULL, NULL, row_id)", "x DESC, row_id")}, NULL) AS donor_id
FROM gappy LEFT JOIN (SELECT * FROM cells JOIN chosen USING (feature)) USING (row_id)"""
