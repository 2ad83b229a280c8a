"""Reference implementations of the corpus jobs in DuckDB SQL. Not designed to scale."""

BYTES_REMOVED_SQL = """
WITH docs AS (
    SELECT doc_id, hex(coalesce(text, '')) AS digits, strlen(coalesce(text, '')) AS n_bytes FROM documents
), piece_starts AS (
    SELECT *, unnest(range(0, n_bytes, 256)) AS start FROM docs
), pieces AS MATERIALIZED (
    SELECT doc_id, n_bytes, start, substr(digits, 2 * start + 1, 2 * (256 + 50)) AS digits FROM piece_starts
), places AS (
    SELECT doc_id, place, unhex(substr(digits, 2 * (place - start) + 1, 100)) AS ahead
    FROM (SELECT *, unnest(range(start, least(start + 256, n_bytes))) AS place FROM pieces)
), repeats AS (
    SELECT *, octet_length(ahead) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY ahead) AS is_repeat FROM places
), covered AS (
    SELECT doc_id, place, hex(ahead)[:2] AS byte,
        bool_or(is_repeat) OVER (own ROWS 49 PRECEDING) AS removed,
        bool_or(is_repeat) OVER (own ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS previous_removed
    FROM repeats WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), totals AS (
    SELECT doc_id,
        count(*) FILTER (removed) AS n_removed,
        count(*) FILTER (removed AND previous_removed IS NOT TRUE) AS n_spans,
        string_agg(byte, '' ORDER BY place) FILTER (NOT removed) AS kept
    FROM covered GROUP BY doc_id
)
SELECT doc_id, n_bytes, coalesce(n_removed, 0) AS n_removed, coalesce(n_spans, 0) AS n_spans,
    sha256(unhex(coalesce(kept, ''))) AS kept_sha256
FROM docs LEFT JOIN totals USING (doc_id)
"""
