"""DuckDB definitions of the final output tables of the queries in ``streams``."""

from tabwright.queries.files_sql import PARSED_LINES_CTES
from tabwright.queries.forests_sql import scoring_ctes
from tabwright.queries.inputs_sql import (
    NAN_TO_NULL,
    PASSENGERS_CTES,
    age_or_fare_bin,
    confusion,
    format_each,
    mode,
    ordinal_code_sql,
)
from tabwright.queries.searches_sql import PARAMETERS

STREAM_MANIFEST_UPSERT = f"""
WITH {PASSENGERS_CTES}, {PARSED_LINES_CTES},
newest AS (
    SELECT * EXCLUDE (exported_at, status) FROM parsed WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY exported_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT * FROM train ANTI JOIN newest USING (passenger_id) UNION ALL BY NAME SELECT * FROM newest"""

STREAM_APPLY_FEATURES = f"""
WITH {PASSENGERS_CTES}, tickets AS (SELECT ticket, count(*) AS n, avg(fare) AS ticket_fare_mean FROM train GROUP BY ticket)
SELECT passenger_id, {age_or_fare_bin("age", "-1")} AS age_bin, coalesce(fare, {mode("fare")}) AS fare,
    {ordinal_code_sql("embarked")}::INT AS embarked_code, coalesce(n, 0) AS ticket_count, ticket_fare_mean
FROM test LEFT JOIN tickets USING (ticket)"""

STREAM_GROUP_STATS = f"""
WITH {PASSENGERS_CTES}
SELECT ticket, count(*) AS n_rows, avg(survived) AS survived_mean, count(fare) AS fare_count, avg(fare) AS fare_mean,
    var_samp(fare) AS fare_var, min(fare) AS fare_min, max(fare) AS fare_max
FROM train WHERE ticket IS NOT NULL GROUP BY ticket"""

STREAM_SCORE_ROWS = f"""
WITH {scoring_ctes("model_id = (SELECT max(model_id) FROM forest_nodes)")}
SELECT row_id, p AS probability, (p > 0.5)::INT AS prediction FROM scores"""

STREAM_DAILY_METRICS = f"""
SELECT entrant, make_timestamp(epoch_us(sent_at))::DATE AS sent_day, {confusion("guess")}, (tp + tn) / count(*) AS acc
FROM (SELECT DISTINCT * FROM submissions WHERE guess IN (0, 1))
JOIN passengers_train USING (passenger_id) GROUP BY 1, 2"""

APPEND_TRIAL_RESULTS = f"""
SELECT DISTINCT * REPLACE ({format_each(NAN_TO_NULL + " AS {0}", ("time_s", "acc", "pre", "spe", "f1"))}) FROM trial_log"""

STREAM_TRIAL_LEADERBOARD = f"""
SELECT search_id, count(DISTINCT trial_id) AS n_trials, count(DISTINCT ({PARAMETERS})) AS n_combinations,
    max(logged_at) AS last_logged_at, first(trial_id ORDER BY score DESC, trial_id) AS best_trial_id,
        max(score) AS best_acc
FROM (SELECT *, coalesce({NAN_TO_NULL.format("acc")}, 0) AS score FROM trial_log) GROUP BY search_id"""
