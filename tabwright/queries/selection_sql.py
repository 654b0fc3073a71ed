"""DuckDB definitions of the queries in ``selection``, except those that need p-values, which DuckDB lacks."""

from itertools import combinations

from tabwright.queries.encoding_sql import crossed
from tabwright.queries.inputs_sql import (
    CATEGORICAL,
    CELLS_CTE,
    CHI2_CRITICAL,
    chi2,
    build_mutual_information_sql,
)

VARIANCE_FILTER = f"""
WITH {CELLS_CTE}
SELECT feature, var_pop(x) AS variance, count(DISTINCT x) > 1 AS varies, coalesce(var_pop(x) > 0.0099, false) AS passes
FROM cells GROUP BY feature"""

MUTUAL_INFO_DISCRETE = f"""
WITH {CELLS_CTE}
SELECT * FROM (SELECT feature, count(x) AS n_rows, count(DISTINCT x) AS n_values FROM cells GROUP BY feature)
LEFT JOIN ({build_mutual_information_sql("cells")}) USING (feature)"""

SELECT_FEATURES = f"""
WITH {CELLS_CTE},
scores AS (
    SELECT feature, coalesce(var_pop(x) > 0.0099, false) AS passes, min(x) AS least, {chi2("x")} AS chi2
    FROM cells GROUP BY feature
),
judged AS (
    SELECT * REPLACE (if(passes, mi, NULL) AS mi), 0.1 * avg(mi) FILTER (passes) OVER () AS mi_cut
    FROM scores LEFT JOIN ({build_mutual_information_sql("cells")}) USING (feature)
)
SELECT feature, CASE
    WHEN NOT passes THEN 'low_variance' WHEN least < 0 THEN 'negative'
    WHEN coalesce(chi2, 0) <= {CHI2_CRITICAL} THEN 'not_significant'
    WHEN mi <= mi_cut THEN 'low_information' ELSE 'selected' END AS outcome, mi, mi_cut
FROM judged"""

_INDICATORS = " UNION ALL ".join(
    f"SELECT '{'&'.join(triple)}_' || {crossed(triple)} AS feature, survived FROM passengers_train"
    for triple in combinations(CATEGORICAL, 3)
)
TRIPLE_CROSS_SCREEN = f"""
WITH counts AS (SELECT feature, count(*) AS n_set, sum(survived)::BIGINT AS n_survived FROM ({_INDICATORS}) GROUP BY 1),
whole AS (SELECT count(*) AS n, avg(survived) AS rate FROM passengers_train)
SELECT feature, n_set, n_survived, n_set / n * (1 - n_set / n) AS variance,
    power(n_survived - n_set * rate, 2) / nullif(n_set * rate * (1 - rate), 0) AS chi2,
    coalesce(variance > 0.0099 AND chi2 > {CHI2_CRITICAL}, false) AS kept
FROM counts, whole"""
