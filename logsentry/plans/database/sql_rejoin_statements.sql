WITH placed AS (
    SELECT *, regexp_matches(message, '^[^\t]+\t *[0-9]{1,18} [^\t]*\t') AS is_head
    FROM database_lines
    WHERE host IS NOT NULL AND byte_offset IS NOT NULL AND message IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY host, source, byte_offset ORDER BY event_key) = 1
), owned AS (
    SELECT
        *, max(byte_offset) FILTER (is_head) OVER (PARTITION BY host, source ORDER BY byte_offset) AS head_offset,
        regexp_extract(message, '(?s)^[^\t]+\t *([0-9]+) ([^\t]*)\t(.*)', ['id', 'kind', 'rest']) AS head
    FROM placed
)
SELECT
    host, source, head_offset AS byte_offset,
    min(event_key) FILTER (is_head) AS event_key, min(ts) FILTER (is_head) AS ts,
    (min(head.id) FILTER (is_head))::BIGINT AS connection_id, min(head.kind) FILTER (is_head) AS entry_type,
    string_agg(CASE WHEN is_head THEN head.rest ELSE message END, chr(10) ORDER BY owned.byte_offset) AS full_text,
    count(*) AS n_lines
FROM owned
WHERE head_offset IS NOT NULL
GROUP BY host, source, head_offset
