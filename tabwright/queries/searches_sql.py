"""DuckDB definitions of the queries in ``searches``."""

from tabwright.boosting.params import PARAMETER_TYPES
from tabwright.queries.inputs_sql import NAN_TO_NULL, correlation, format_each

PARAMETERS = ", ".join(PARAMETER_TYPES)
_FILL_MISSING_WITH_ZERO = f"coalesce({NAN_TO_NULL}, 0)::DOUBLE AS {{0}}"


def _values(param_name: str, sql_type: str) -> str:
    is_valid_int = "param_value = trunc(param_value) AND param_value BETWEEN -2147483648 AND 2147483647"
    return f"""JOIN (
        SELECT DISTINCT search_id, param_value::{sql_type} AS {param_name} FROM search_grids
        WHERE param_name = '{param_name}' AND {NAN_TO_NULL.format("param_value")} IS NOT NULL
            AND {is_valid_int if sql_type == "int" else "true"}
    ) USING (search_id)"""


PENDING_TRIALS = f"""
SELECT * FROM (SELECT DISTINCT search_id FROM search_grids)
{" ".join(_values(*item) for item in PARAMETER_TYPES.items())}
EXCEPT SELECT search_id, {PARAMETERS} FROM trial_log"""

_ANALYZED_COLUMNS = (*list(PARAMETER_TYPES)[:7], "time_s", "acc", "pre", "spe", "f1")
ANALYZE_TRIAL_LOG = f"""
WITH filled AS (SELECT search_id, {format_each(_FILL_MISSING_WITH_ZERO, _ANALYZED_COLUMNS)} FROM trial_log),
pairs AS (
    SELECT * FROM (SELECT *, 'acc' AS metric, acc AS y FROM filled UNION ALL SELECT *, 'f1', f1 FROM filled)
    UNPIVOT (x FOR column_name IN ({", ".join(_ANALYZED_COLUMNS)}))
)
SELECT *, (row_number() OVER (PARTITION BY search_id, metric ORDER BY round(r, 9) DESC NULLS LAST,
    column_name))::INT AS place
FROM (SELECT search_id, metric, column_name, count(*) AS n_trials, {correlation("x", "y")} AS r
    FROM pairs GROUP BY 1, 2, 3)"""

TOP_BOTTOM_TRIALS = f"""
WITH placed AS (
    SELECT *, (row_number() OVER (PARTITION BY search_id ORDER BY acc DESC, trial_id))::INT AS place,
        count(*) OVER (PARTITION BY search_id) AS n
    FROM (SELECT * REPLACE ({format_each(_FILL_MISSING_WITH_ZERO, ("acc", "f1"))}) FROM trial_log)
)
SELECT search_id, side, place, trial_id, acc, f1, epoch, reg_lambda, gamma, cover, learning_rate, quantiles, tree_height
FROM (SELECT *, 'best' AS side FROM placed WHERE place <= 5
    UNION ALL SELECT *, 'worst' FROM placed WHERE place > n - 5)"""

_CONFUSION_MATRIX_PATTERN = (
    r"^~\[~\[~#_#~\]~\[~#_#~\]~\]~$".replace("~", r"[ \n]*")
    .replace("_", r"[ \n]+")
    .replace("#", "([0-9]{1,18})")
)
TRIAL_CONFUSION_COUNTS = f"""
SELECT trial_id, coalesce(regexp_matches(confusion, '{_CONFUSION_MATRIX_PATTERN}'), false) AS readable,
    {format_each("try_cast(found.{0} AS BIGINT) AS {0}", ("tn", "fp", "fn", "tp"))}, tp / nullif(tp + fn, 0) AS rec
FROM (SELECT DISTINCT trial_id, confusion, regexp_extract(confusion, '{_CONFUSION_MATRIX_PATTERN}', ['tn', 'fp', 'fn', 'tp']) AS found
    FROM trial_log)"""
