"""DuckDB definitions of the queries in ``groups``."""

from tabwright.queries.inputs_sql import (
    CATEGORICAL,
    CATEGORICAL_STATS,
    NUMERIC_STATS,
    PASSENGERS_CTES,
    PORT_CODE,
    SEX_CODE,
    format_each,
    snap_to_zero,
    statistics,
)

GROUP_STATS = f"""
WITH {PASSENGERS_CTES},
groups AS (
    SELECT ticket, {statistics(NUMERIC_STATS, "fare", "fare_ticket_{}")},
        {statistics(CATEGORICAL_STATS, "parch", "parch_ticket_{}")}
    FROM train GROUP BY ticket
)
SELECT passenger_id, groups.* EXCLUDE (ticket) FROM train LEFT JOIN groups USING (ticket)"""

_KURTOSIS = """n * (n + 1) / ((n - 1) * (n - 2) * (n - 3)) * list_sum([((x - mean) / std) ** 4 FOR x IN fares])
    - 3 * (n - 1) ** 2 / ((n - 2) * (n - 3))"""

GROUP_NAMED_AGGREGATES = f"""
WITH {PASSENGERS_CTES},
groups AS (
    SELECT ticket, count(fare)::DOUBLE AS n, list(fare) AS fares, avg(fare) AS mean, coalesce(sum(fare), 0) AS total,
        if(n > 1 AND min(fare) = max(fare), 0, stddev_samp(fare)) AS std,
        first(passenger_id ORDER BY fare, passenger_id) FILTER (fare IS NOT NULL) AS cheapest,
        first(passenger_id ORDER BY fare DESC, passenger_id) FILTER (fare IS NOT NULL) AS dearest,
        arg_min(parch, passenger_id) AS earliest, arg_max(parch, passenger_id) AS latest, count(*) AS size,
        count(*) FILTER (parch <> 0) AS n_set, count(*) FILTER (parch = 0) AS n_zero
    FROM train GROUP BY ticket
)
SELECT passenger_id, total AS fare_ticket_sum, std AS fare_ticket_std, std / sqrt(n) AS fare_ticket_sem,
    CASE WHEN n < 4 THEN NULL WHEN std = 0 THEN 0 ELSE {snap_to_zero(_KURTOSIS)} END AS fare_ticket_kurt,
    cheapest AS fare_ticket_idxmin, dearest AS fare_ticket_idxmax, earliest AS parch_ticket_first,
    latest AS parch_ticket_last, size AS parch_ticket_size, n_set > 0 AS parch_ticket_any,
    n_zero = 0 AS parch_ticket_all
FROM train LEFT JOIN groups USING (ticket)"""

GROUP_STATS_MULTI = f"""
WITH {PASSENGERS_CTES},
groups AS (
    SELECT pclass, sex, embarked, {statistics(NUMERIC_STATS, "age", "age_{}")},
        {statistics(CATEGORICAL_STATS, "sibsp", "sibsp_{}")}
    FROM train GROUP BY 1, 2, 3
)
SELECT passenger_id, groups.* EXCLUDE (pclass, sex, embarked)
FROM train LEFT JOIN groups USING (pclass, sex, embarked)"""

GROUP_STATS_EXTENDED = f"""
WITH {PASSENGERS_CTES},
groups AS (SELECT sibsp, {statistics(("mean", "var", "median", "q1", "q2"), "fare")} FROM train GROUP BY sibsp)
SELECT passenger_id, mean, var, median, q1, q2,
    sibsp / nullif(mean + 1e-5, 0) AS dive1, sibsp / nullif(median + 1e-5, 0) AS dive2,
    {snap_to_zero("sibsp - mean")} AS minus1, {snap_to_zero("sibsp - median")} AS minus2, minus1 / (sqrt(var) + 1e-5) AS norm,
    {snap_to_zero("q2 - q1")} AS gap, {snap_to_zero("median - mean")} AS mag1, median / nullif(mean + 1e-5, 0) AS mag2,
    sqrt(var) / nullif(mean + 1e-5, 0) AS cv
FROM train LEFT JOIN groups USING (sibsp)"""

GROUP_DEVIATION_FEATURES = f"""
WITH {PASSENGERS_CTES},
groups AS (SELECT ticket, favg(fare) AS mean, {statistics(("var", "median"), "fare")} FROM train GROUP BY ticket)
SELECT passenger_id, fare / nullif(mean + 1e-5, 0) AS dive1, fare / nullif(median + 1e-5, 0) AS dive2,
    {snap_to_zero("fare - mean")} AS minus1, {snap_to_zero("fare - median")} AS minus2, minus1 / (sqrt(var) + 1e-5) AS norm
FROM train LEFT JOIN groups USING (ticket)"""

GROUP_STATS_FIT_APPLY = f"""
WITH {PASSENGERS_CTES},
groups AS (SELECT ticket, {statistics(NUMERIC_STATS, "age", "age_ticket_{}")} FROM train GROUP BY ticket)
SELECT dataset, passenger_id, groups.ticket IS NOT NULL AS seen, groups.* EXCLUDE (ticket)
FROM everyone LEFT JOIN groups ON everyone.ticket = groups.ticket"""


def _sweep_stats_sql(key: str, column: str) -> str:
    stats = CATEGORICAL_STATS if column in CATEGORICAL else NUMERIC_STATS
    return f"""
    SELECT '{key}' AS key_column, key_value, '{column}_{key}_' || stat AS feature, stat_value,
        (SELECT count(*) FROM coded WHERE dataset = 'test' AND {key} = key_value) AS n_test_rows
    FROM (
        SELECT {key} AS key_value, {statistics(stats, column)} FROM coded
        WHERE dataset = 'train' AND {key} IS NOT NULL GROUP BY 1
    ) UNPIVOT INCLUDE NULLS (stat_value FOR stat IN ({format_each('"{0}"', stats)}))"""


GROUP_STATS_SWEEP = f"""
WITH {PASSENGERS_CTES},
coded AS MATERIALIZED (SELECT * REPLACE ({SEX_CODE} AS sex, {PORT_CODE} AS embarked) FROM everyone)
{" UNION ALL ".join(_sweep_stats_sql(k, c) for k in CATEGORICAL for c in ("age", "fare", *CATEGORICAL) if c != k)}"""

TRANSFER_BY_KEY = f"""
WITH {PASSENGERS_CTES},
groups AS (
    SELECT cabin, count(*) AS n, {format_each("avg({0}) AS {0}_mean", ("age", "fare", "sibsp", "parch"))}
    FROM train GROUP BY cabin
)
SELECT passenger_id, coalesce(n, 0) AS n_train, groups.* EXCLUDE (cabin, n) FROM test LEFT JOIN groups USING (cabin)"""
