"""DuckDB definitions of the queries in ``training`` that do not use sampling, unrolled into CTEs per tree level."""

from tabwright.queries.forests_sql import best_split_sql, gains
from tabwright.queries.inputs_sql import CELLS_CTE


def _build_boosting_sql(n_trees: int, height: int) -> str:
    ctes = [
        CELLS_CTE,
        "margins0 AS (SELECT row_id, survived, 0::DOUBLE AS margin FROM feature_rows)",
    ]
    node_queries = []
    for tree in range(1, n_trees + 1):
        ctes.append(f"""rows{tree}_0 AS MATERIALIZED (
            SELECT row_id, 1 AS node_no, survived - p AS g, p * (1 - p) AS h
            FROM (SELECT *, 1 / (1 + exp(-margin)) AS p FROM margins{tree - 1}))""")
        for depth in range(height):
            rows_cte = f"rows{tree}_{depth}"
            splits = f"splits{tree}_{depth}"
            ctes.append(
                f"{splits} AS MATERIALIZED ({best_split_sql(f'({gains(rows_cte)})', 'node_no')})"
            )
            ctes.append(
                f"""rows{tree}_{depth + 1} AS MATERIALIZED (
                SELECT row_id, 2 * node_no + if(x <= cut, 0, 1) AS node_no, g, h
                FROM {rows_cte} JOIN {splits} USING (node_no) JOIN cells USING (row_id, feature))"""
            )
        node_assignments = " UNION ALL ".join(
            f"FROM rows{tree}_{depth}" for depth in range(height + 1)
        )
        splits = " UNION ALL ".join(
            f"FROM splits{tree}_{depth}" for depth in range(height)
        )
        ctes.append(
            f"""nodes{tree} AS MATERIALIZED (
            SELECT {tree} AS tree_no, sums.*, feature, cut AS split_value, gain
            FROM (SELECT node_no, count(*) AS n_rows, sum(h) AS weight, sum(g) / (sum(h) + 1.00001) AS log_odds
                FROM ({node_assignments}) GROUP BY node_no) sums LEFT JOIN ({splits}) USING (node_no))"""
        )
        ctes.append(f"""margins{tree} AS MATERIALIZED (
            SELECT row_id, survived, margin + 0.3 * log_odds AS margin
            FROM margins{tree - 1} JOIN (SELECT row_id, max(node_no) AS node_no
                FROM ({node_assignments}) GROUP BY 1) USING (row_id)
            JOIN nodes{tree} USING (node_no))""")
        node_queries.append(f"SELECT * FROM nodes{tree}")
    return f"WITH {', '.join(ctes)} {' UNION ALL '.join(node_queries)}"


GROW_TREE = (
    f"SELECT * EXCLUDE (tree_no) FROM ({_build_boosting_sql(n_trees=1, height=6)})"
)

BOOST_FIT = _build_boosting_sql(n_trees=10, height=3)
