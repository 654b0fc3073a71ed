"""DuckDB definitions of the queries in ``stages``, except those that need k-NN mutual information."""

from itertools import combinations

from tabwright.queries.cleaning_sql import CLEANED_CTES
from tabwright.queries.encoding_sql import crossed
from tabwright.queries.inputs_sql import (
    CATEGORICAL,
    CHI2_CRITICAL,
    chi2,
    build_mutual_information_sql,
    ordinal_code_sql,
    union,
)

_DISCRETE_COLUMNS = ("pclass", "sex", "age", "sibsp", "parch", "embarked")
_ACTIVE_INDICATOR_NAMES = ", ".join(
    f"'{'&'.join(pair)}_' || {crossed(pair)}"
    for pair in combinations(_DISCRETE_COLUMNS, 2)
)

CROSS_FEATURE_STAGE = f"""
WITH {CLEANED_CTES},
hot AS (SELECT dataset, survived, [{_ACTIVE_INDICATOR_NAMES}] AS names FROM cleaned),
indicators AS (SELECT DISTINCT unnest(names) AS feature FROM hot WHERE dataset = 'train'),
candidates AS (
    SELECT dataset, survived, feature, list_contains(names, feature)::DOUBLE AS x FROM hot, indicators
    UNION ALL {union("SELECT dataset, survived, '{0}', {0} FROM cleaned", (*_DISCRETE_COLUMNS, "fare"))}
),
learned AS (SELECT * FROM candidates WHERE dataset = 'train'),
scores AS (
    SELECT feature, var_pop(x) AS variance, round(var_pop(x), 13) > 0.0099 AS passes, {chi2("x")} AS chi2,
        sum(x) AS train_sum
    FROM learned GROUP BY feature
)
SELECT feature, variance, if(passes, s.chi2, NULL) AS chi2, if(passes, m.mi, NULL) AS mi,
    coalesce(passes AND s.chi2 > {CHI2_CRITICAL} AND m.mi > 0.1 * avg(m.mi) FILTER (passes) OVER (), false) AS selected,
    train_sum, coalesce(test_sum, 0 * train_sum) AS test_sum
FROM scores s LEFT JOIN ({build_mutual_information_sql("learned")}) m USING (feature)
LEFT JOIN (SELECT feature, sum(x) AS test_sum FROM candidates WHERE dataset = 'test' GROUP BY 1) USING (feature)"""

_RANKS = " UNION ALL ".join(
    f"SELECT '{column}' AS feature, {ordinal_code_sql(column, 'learned')} AS x, survived FROM learned"
    for column in CATEGORICAL
)
SELECT_GROUP_KEYS = f"""
WITH {CLEANED_CTES}, learned AS (SELECT * FROM cleaned WHERE dataset = 'train'), ranks AS ({_RANKS})
SELECT feature AS column_name, chi2, mi,
    coalesce(chi2 > {CHI2_CRITICAL} AND mi > 0.1 * avg(mi) OVER (), false) AS is_key
FROM (SELECT feature, {chi2("x")} AS chi2 FROM ranks GROUP BY 1)
LEFT JOIN ({build_mutual_information_sql("ranks")}) USING (feature)"""
