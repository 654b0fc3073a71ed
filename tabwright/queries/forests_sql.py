"""DuckDB definitions of the queries in ``forests``."""

from tabwright.queries.inputs_sql import CELLS_CTE, METRIC_EXPRS, NAN_TO_NULL, confusion


def scoring_ctes(model_filter: str = "true") -> str:
    """Build CTEs for each row's leaf per tree (``leaves``) and probability per matching model (``scores``)."""
    return f"""RECURSIVE {CELLS_CTE},
nodes AS (
    SELECT *, (SELECT count(*) = 2 FROM forest_nodes c WHERE c.model_id = n.model_id AND c.tree_no = n.tree_no
        AND c.node_no > 1 AND c.node_no // 2 = n.node_no) AS is_split
    FROM forest_nodes n WHERE {model_filter}
),
paths AS (
    SELECT model_id, tree_no, row_id, 1 AS node_no FROM nodes, feature_rows WHERE node_no = 1
    UNION ALL
    SELECT model_id, tree_no, p.row_id, 2 * node_no + if(x <= {NAN_TO_NULL.format("split_value")}, 0, 1)
    FROM paths p JOIN nodes n USING (model_id, tree_no, node_no)
    LEFT JOIN cells c ON c.row_id = p.row_id AND c.feature = n.feature WHERE is_split
),
leaves AS (
    SELECT model_id, tree_no, row_id, survived, node_no, coalesce(log_odds, 0) AS log_odds
    FROM (SELECT * FROM (SELECT DISTINCT model_id, tree_no FROM nodes), (SELECT row_id, survived FROM feature_rows))
    LEFT JOIN (SELECT * FROM paths JOIN nodes USING (model_id, tree_no, node_no) WHERE NOT is_split)
    USING (model_id, tree_no, row_id)
),
scores AS (SELECT model_id, row_id, survived, 1 / (1 + exp(-0.3 * sum(log_odds))) AS p FROM leaves GROUP BY ALL)"""


def split_candidates_sql(gradients_table: str) -> str:
    """Build a query for each node's split candidates at five weighted quantiles, given (row_id, node_no, g, h)."""
    return f"""
    SELECT * FROM (
        SELECT node_no, feature, x AS cut, count(*) OVER (PARTITION BY node_no, feature) AS n_values, sum(h) AS h_own,
            sum(sum(g)) OVER up_to AS g_left, sum(sum(h)) OVER up_to AS h_left, sum(count(*)) OVER up_to AS n_left
        FROM cells JOIN {gradients_table} USING (row_id) WHERE x IS NOT NULL GROUP BY 1, 2, 3
        WINDOW up_to AS (PARTITION BY node_no, feature ORDER BY x)
    ) JOIN (SELECT node_no, sum(g) AS g_all, sum(h) AS h_all, count(*) AS n_all FROM {gradients_table} GROUP BY 1) USING (node_no)
    WHERE n_values <= 5 OR list_bool_or(
        [h_left > j * h_all / 6 + 1e-5 AND h_left - h_own <= j * h_all / 6 + 1e-5 FOR j IN range(1, 6)])"""


def gains(gradients_table: str) -> str:
    """Build a query for the split candidates with positive gain and two non-empty children."""
    return f"""
    SELECT *, g_left ** 2 / (h_left + 1.00001) + (g_all - g_left) ** 2 / (h_all - h_left + 1.00001)
        - g_all ** 2 / (h_all + 1.00001) AS gain
    FROM ({split_candidates_sql(gradients_table)}) WHERE n_left < n_all AND gain > 0"""


def best_split_sql(table: str, partition_by: str) -> str:
    """Build a query for the highest-gain split per group, breaking near-ties by feature and then threshold."""
    return f"""
    SELECT * FROM (SELECT * FROM {table} QUALIFY gain >= (1 - 1e-9) * max(gain) OVER (PARTITION BY {partition_by}))
    QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY feature, cut) = 1"""


_FIRST_MODEL_CTES = scoring_ctes("model_id = (SELECT min(model_id) FROM forest_nodes)")
_WEIGHTED_CTES = f"""{_FIRST_MODEL_CTES},
weighted AS (SELECT row_id, 1 AS node_no, survived - p AS g, p * (1 - p) AS h FROM scores)"""

BOOST_PREDICT = f"WITH {scoring_ctes()} SELECT model_id, row_id, p AS probability, (p > 0.5)::INT AS prediction FROM scores"

COMPARE_SAVED_MODELS = f"""
WITH {scoring_ctes()}
SELECT *, (row_number() OVER (ORDER BY acc DESC, model_id))::INT AS place
FROM (SELECT *, {METRIC_EXPRS} FROM (SELECT model_id, {confusion("(p > 0.5)::INT")} FROM scores GROUP BY model_id))"""

LEARNING_CURVE = f"""
WITH {scoring_ctes()},
steps AS (
    SELECT *, 1 / (1 + exp(-0.3 * sum(log_odds) OVER (PARTITION BY model_id, row_id ORDER BY tree_no))) AS p FROM leaves
)
SELECT model_id, tree_no, avg(-ln(if(survived = 1, p, 1 - p) + 1e-16)) AS log_loss,
    sum(if(survived = 1, -ln(p + 1e-16), 0)) AS positive_log_loss_sum, avg(((p > 0.5)::INT = survived)::INT) AS acc
FROM steps GROUP BY ALL"""

LEAF_STATISTICS = f"""
WITH {_FIRST_MODEL_CTES},
steps AS (
    SELECT *, 1 / (1 + exp(-0.3 * (sum(log_odds) OVER (PARTITION BY row_id ORDER BY tree_no) - log_odds))) AS p
    FROM leaves
)
SELECT tree_no, node_no, count(*) AS n_rows, sum(survived - p) AS residual, sum(p * (1 - p)) AS weight,
    residual / (weight + 1.00001) AS new_log_odds
FROM steps WHERE node_no IS NOT NULL GROUP BY tree_no, node_no"""

FEATURE_IMPORTANCE = f"""
WITH {scoring_ctes()},
steps AS (
    SELECT model_id, tree_no, row_id, survived,
        1 / (1 + exp(-0.3 * (sum(log_odds) OVER (PARTITION BY model_id, row_id ORDER BY tree_no) - log_odds))) AS p
    FROM leaves
),
visited AS (
    SELECT model_id, tree_no, node_no, count(*) AS n, sum(p * (1 - p)) AS h,
        sum(survived - p) ** 2 / (h + 1.00001) AS score
    FROM paths JOIN steps USING (model_id, tree_no, row_id) GROUP BY 1, 2, 3
),
children AS (
    SELECT model_id, tree_no, node_no // 2 AS node_no, count(*) AS n_sides, sum(score) AS scores
    FROM visited GROUP BY 1, 2, 3
),
splits AS (
    SELECT model_id, feature, n, h, if(n_sides = 2, scores - score, 0) AS own_gain
    FROM visited JOIN children USING (model_id, tree_no, node_no) JOIN nodes USING (model_id, tree_no, node_no)
),
listed AS (SELECT DISTINCT model_id, printf('f%02d', range) AS feature FROM nodes, range(1, 64))
SELECT *, (row_number() OVER (PARTITION BY model_id ORDER BY round(gain, 6) DESC, feature))::INT AS place
FROM (
    SELECT model_id, feature, count(n) AS n_splits, coalesce(sum(n), 0)::BIGINT AS n_visits,
        coalesce(sum(h), 0) AS weight, coalesce(sum(own_gain), 0) AS gain
    FROM listed LEFT JOIN splits USING (model_id, feature) GROUP BY 1, 2
)"""

WEIGHTED_QUANTILES = f"""
WITH {_WEIGHTED_CTES}
SELECT feature, (row_number() OVER (PARTITION BY feature ORDER BY cut))::INT AS cut_no, cut, h_left AS weight_left
FROM ({split_candidates_sql("weighted")})"""

BEST_SPLITS = f"""
WITH {_WEIGHTED_CTES}, gains AS ({gains("weighted")}), best AS ({best_split_sql("gains", "feature")})
SELECT feature, cut AS split_value, gain, n_left::BIGINT AS n_left, (n_all - n_left)::BIGINT AS n_right,
    feature = (SELECT feature FROM ({best_split_sql("best", "node_no")})) AS is_best
FROM best"""
