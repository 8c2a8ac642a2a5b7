WITH marked AS (
    SELECT
        *, entry_type = 'Connect' OR coalesce(lag(entry_type) OVER in_order, 'Quit') = 'Quit' AS begins,
        event_key IN (SELECT event_key FROM scored_lines WHERE prediction <> 'clean') AS is_attack
    FROM sql_rejoin_statements
    WINDOW in_order AS (PARTITION BY host, source, connection_id ORDER BY byte_offset)
), grouped AS (
    SELECT *, max(byte_offset) FILTER (begins) OVER (
        PARTITION BY host, source, connection_id ORDER BY byte_offset
    ) AS first_offset
    FROM marked
)
SELECT
    host, source, first_offset, connection_id,
    min(split_part(full_text, '@', 1)) FILTER (entry_type = 'Connect') AS account,
    min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) FILTER (entry_type IN ('Query', 'Execute')) AS n_statements,
    count(*) FILTER (is_attack) AS n_attacks, arg_max(entry_type, byte_offset) = 'Quit' AS is_closed
FROM grouped
GROUP BY host, source, first_offset, connection_id
