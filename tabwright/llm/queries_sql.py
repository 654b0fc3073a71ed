"""DuckDB reference implementations of the ``queries`` that can be expressed in SQL. Intended for small tables."""

_LOWERCASE_TEXT_EXPR = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NON_WHITESPACE_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_NGRAMS_EXPR = "unnest([w[j : j + n - 1] FOR j IN range(1, len(w) - n + 2)])"

# Connected components over the symmetric edge list links (a, b): map each node to the smallest reachable node id.
_COMPONENTS_CTE = """
reach(a, b) AS (SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a),
components AS (SELECT a, min(b) AS smallest FROM reach GROUP BY a)"""

EMBEDDING_NEAR_DUPLICATES = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])
),
links AS (
    SELECT p.vec_id AS a, q.vec_id AS b FROM usable p JOIN usable q ON p.label = q.label AND p.vec_id <> q.vec_id
    WHERE CASE WHEN len(p.v) = len(q.v) THEN list_cosine_similarity(p.v, q.v) >= 0.93 END
), {_COMPONENTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.a = vec_id) AS n_links,
    coalesce(smallest, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN components ON a = vec_id"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_EXPR}, {_ALPHANUMERIC_PATTERN}) AS w FROM documents),
items AS (
    SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_EXPR}, {_ALPHANUMERIC_PATTERN}) AS w, least(len(w), 10) AS n FROM benchmark
),
wanted AS (SELECT item_id, n, {_NGRAMS_EXPR} AS run FROM items WHERE n > 0),
runs AS (
    SELECT doc_id, unnest(range(1, len(w) - n + 2)) AS i, {_NGRAMS_EXPR} AS run
    FROM docs, (SELECT DISTINCT n FROM wanted)
),
found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(i, i + n)) AS place FROM runs JOIN wanted USING (run)) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)"""


def _build_repeat_marking_sql(tokens_expr: str, separator: str) -> str:
    """Build CTEs that count each document's tokens covered by a 50-gram of an earlier document and keep the rest."""
    return f"""
WITH docs AS (SELECT doc_id, {tokens_expr} AS u FROM documents),
units AS (SELECT doc_id, unnest(range(len(u))) AS i, unnest(u) AS unit FROM docs),
runs AS (
    SELECT doc_id, i, string_agg(unit, '{separator}') OVER ahead AS run FROM units
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
),
repeats AS (SELECT doc_id, i, true AS opens FROM runs QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)),
marked AS (
    SELECT *, count(opens) OVER (in_order ROWS 49 PRECEDING) > 0 AS removed,
        count(opens) OVER (in_order ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) > 0 AS follows_removed
    FROM units LEFT JOIN repeats USING (doc_id, i) WINDOW in_order AS (PARTITION BY doc_id ORDER BY i)
),
outcome AS (
    SELECT doc_id, count(unit) AS n_units, count(*) FILTER (removed) AS n_removed,
        count(*) FILTER (removed AND NOT follows_removed) AS n_spans,
        coalesce(string_agg(unit, '{separator}' ORDER BY i) FILTER (NOT removed), '') AS kept
    FROM docs LEFT JOIN marked USING (doc_id) GROUP BY doc_id
)"""


REPEATED_BYTE_DEDUP = f"""{_build_repeat_marking_sql("regexp_extract_all(hex(encode(text)), '..')", "")}
SELECT doc_id, n_units AS n_bytes, n_removed, n_spans, sha256(unhex(kept)) AS kept_sha256 FROM outcome"""

REPEATED_PHRASE_DEDUP = f"""{_build_repeat_marking_sql(f"regexp_extract_all(text, {_NON_WHITESPACE_PATTERN})", " ")}
SELECT doc_id, n_units AS n_words, n_removed, sha256(kept) AS kept_sha256 FROM outcome"""

SHINGLE_JACCARD_GROUPS = f"""
WITH RECURSIVE docs AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_EXPR}, {_NON_WHITESPACE_PATTERN}) AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([w[i : i + 2] FOR i IN range(1, greatest(len(w) - 1, 2))]) AS shingle
    FROM docs WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT p.doc_id AS a, q.doc_id AS b, count(*) AS n FROM shingles p JOIN shingles q USING (shingle) GROUP BY 1, 2
),
links AS (
    SELECT a, b FROM shared JOIN sizes p ON a = p.doc_id JOIN sizes q ON b = q.doc_id
    WHERE 100 * shared.n >= 90 * (p.n + q.n - shared.n)
), {_COMPONENTS_CTE}
SELECT doc_id, coalesce(n, 0) AS n_shingles, coalesce(smallest, doc_id) AS component_id
FROM docs LEFT JOIN sizes USING (doc_id) LEFT JOIN components ON a = doc_id"""
