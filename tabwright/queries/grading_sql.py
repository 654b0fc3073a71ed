"""DuckDB definitions of the queries in ``grading``."""

from tabwright.queries.inputs_sql import METRIC_EXPRS, confusion

_GRADED_CTES = """
final AS (
    SELECT * FROM submissions WHERE guess IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY entrant, passenger_id ORDER BY sent_at DESC, guess DESC) = 1
),
graded AS (
    SELECT entrant, guess, survived FROM (SELECT DISTINCT entrant FROM submissions)
    LEFT JOIN final USING (entrant) LEFT JOIN passengers_train USING (passenger_id)
)"""

CONFUSION_MATRIX = f"""
WITH {_GRADED_CTES}
SELECT entrant, t AS survived, g AS guess, count(*) FILTER (graded.survived = t AND graded.guess = g) AS n_rows
FROM graded, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(t, g) GROUP BY entrant, t, g"""

CLASSIFICATION_METRICS = f"""
WITH {_GRADED_CTES}
SELECT entrant, tn + fp + fn + tp AS n_graded, n - (tn + fp + fn + tp) AS n_unlabelled, {METRIC_EXPRS}
FROM (SELECT entrant, count(guess) AS n, {confusion("guess")} FROM graded GROUP BY entrant)"""
