"""DuckDB definitions of the queries in ``files``."""

from tabwright.queries.inputs_sql import PASSENGERS_CTES, format_each

_COLUMN_TYPES = {
    "passenger_id": "BIGINT",
    "survived": "INT",
    "pclass": "INT",
    "full_name": "VARCHAR",
    "sex": "VARCHAR",
    "age": "DOUBLE",
    "sibsp": "INT",
    "parch": "INT",
    "ticket": "VARCHAR",
    "fare": "DOUBLE",
    "cabin": "VARCHAR",
    "embarked": "VARCHAR",
}
_CSV_RECORD_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * len(_COLUMN_TYPES))
_UNQUOTE_FIELD = (
    """nullif(if(f.{0} LIKE '"%', replace(f.{0}[2:-2], '""', '"'), f.{0}), '') AS {0}"""
)
_INTEGER_CHECK = "coalesce(regexp_full_match({0}, '-?[0-9]+') AND try_cast({0} AS INT) IS NOT NULL OR {0} IS NULL, false)"
_DECIMAL_CHECK = "({0} IS NULL OR regexp_full_match({0}, '-?[0-9]+([.][0-9]+)?') AND isfinite(try_cast({0} AS DOUBLE)))"

# The `parsed` CTE holds the deduplicated records with their validation status and typed fields.
PARSED_LINES_CTES = f"""
split AS (
    SELECT *, regexp_full_match(raw_line, '{_CSV_RECORD_PATTERN}') AS well_formed,
        regexp_extract(raw_line, '^{_CSV_RECORD_PATTERN}$', {list(_COLUMN_TYPES)}) AS f
    FROM (SELECT DISTINCT * FROM manifest_lines WHERE line_no <> 1 AND raw_line <> '')
),
texts AS (SELECT file_id, line_no, exported_at, well_formed, {format_each(_UNQUOTE_FIELD, _COLUMN_TYPES)} FROM split),
judged AS (
    SELECT *, CASE
        WHEN NOT well_formed THEN 'malformed'
        WHEN regexp_full_match(passenger_id, '-?[0-9]+') AND try_cast(passenger_id AS BIGINT) IS NOT NULL
            AND survived IN ('0', '1') AND {format_each(_INTEGER_CHECK, ("pclass", "sibsp", "parch"), " AND ")}
            AND {format_each(_DECIMAL_CHECK, ("age", "fare"), " AND ")} THEN 'ok'
        ELSE 'invalid' END AS status
    FROM texts
),
parsed AS (
    SELECT file_id, line_no, exported_at, status,
        {", ".join(f"if(status = 'ok', try_cast({name} AS {sql_type}), NULL) AS {name}" for name, sql_type in _COLUMN_TYPES.items())}
    FROM judged
)"""

INGEST_MANIFEST_FILES = (
    f"WITH {PARSED_LINES_CTES} SELECT * EXCLUDE (exported_at) FROM parsed"
)

SAVE_STAGE_ROUNDTRIP = f"""
WITH {PASSENGERS_CTES}
SELECT * REPLACE ({format_each("nullif({0}, '') AS {0}", ("full_name", "sex", "ticket", "cabin", "embarked"))}) FROM train"""
