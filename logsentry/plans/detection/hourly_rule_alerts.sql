WITH labelled AS (
    SELECT 'DB' AS log_type, ts, CASE
        WHEN has_sleep = 1 THEN 'time_based' WHEN repeats >= 3 THEN 'union' WHEN has_hex = 1 THEN 'hex'
    END AS label
    FROM sql_features
    UNION ALL
    SELECT 'IIS', ts, CASE
        WHEN 'UNION' IN words THEN 'sqli' WHEN 'script' IN words THEN 'xss' WHEN 'passwd' IN words THEN 'traversal'
    END
    FROM parsed_requests
)
SELECT
    log_type, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    string_agg(DISTINCT label, ' ' ORDER BY label) AS attacks, count(*) AS n_events,
    'ALERT! ' || log_type || ' has detected attacks.' AS subject,
    log_type || ' has detected the following attacks: ' || attacks || chr(10) AS body
FROM (SELECT *, date_trunc('hour', ts) AS window_start FROM labelled WHERE label IS NOT NULL AND ts IS NOT NULL)
GROUP BY log_type, window_start
