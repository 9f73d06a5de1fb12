WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents),
stretches AS MATERIALIZED (
    SELECT doc_id, first, bytes[first + 1:first + 399] AS bytes
    FROM (SELECT *, unnest(range(0, octet_length(bytes), 200)) AS first FROM texts)
),
windows AS (
    SELECT doc_id, first + step AS start, bytes[step + 1:step + 200] AS content
    FROM (SELECT *, unnest(range(octet_length(bytes) - 199)) AS step FROM stretches)
),
repeated AS (
    SELECT doc_id, start FROM windows WHERE content IN (SELECT content FROM windows GROUP BY ALL HAVING count(*) > 1)
),
-- What lies before each repeated window, and before the end, since the previous one.
gaps AS (
    SELECT *, lag(start + 200) OVER (PARTITION BY doc_id ORDER BY start) AS since
    FROM (SELECT *, true AS is_window FROM repeated UNION ALL SELECT doc_id, octet_length(bytes), false FROM texts)
    QUALIFY since IS NULL OR start > since
),
kept AS (
    SELECT
        doc_id,
        any_value(octet_length(bytes)) AS n_bytes,
        count(*) FILTER (is_window) AS n_spans,
        unhex(string_agg(hex(bytes[coalesce(since, 0) + 1:start]), '' ORDER BY start)) AS rest
    FROM gaps JOIN texts USING (doc_id) GROUP BY doc_id
)
SELECT doc_id, n_bytes, n_bytes - octet_length(rest) AS n_removed, n_spans, sha256(rest) AS kept_sha256 FROM kept
