WITH timely_requests AS (
    SELECT *, CASE WHEN client_ip IS NULL OR server_time IS NULL THEN 0 ELSE coalesce(epoch(
        server_time - lag(server_time) OVER (
            PARTITION BY client_ip, time_bucket(INTERVAL 5 SECOND, ts) ORDER BY server_time, event_key
        )
    ) % 86400, -999) END AS window_gap
    FROM parsed_requests
    WHERE indexed_at <= time_bucket(INTERVAL 5 SECOND, ts) + INTERVAL 10 SECOND
), labelled AS (
    SELECT 'current' AS detector, log_type, ts, indexed_at, prediction FROM live_labels
    UNION ALL
    SELECT 'legacy', 'DB', ts, indexed_at, coalesce(prediction, 'unknown')
    FROM database_lines
    LEFT JOIN (SELECT * FROM line_winners WHERE is_legacy) USING (event_key)
    UNION ALL
    SELECT 'legacy', 'IIS', ts, indexed_at, coalesce(list_min([
        (-(c.base + c.per_second * window_gap), c.class_id, c.prediction) FOR c IN classes
    ])[3], 'unknown')
    FROM timely_requests
    LEFT JOIN (SELECT * FROM request_class_scores WHERE is_legacy) USING (event_key)
    UNION ALL
    SELECT 'rule', 'DB', ts, indexed_at, CASE
        WHEN has_sleep = 1 THEN 'time_based' WHEN repeats >= 3 THEN 'union' WHEN has_hex = 1 THEN 'hex'
    END
    FROM line_features
    JOIN (SELECT DISTINCT event_key, indexed_at FROM database_lines) USING (event_key)
    UNION ALL
    SELECT 'rule', 'IIS', ts, indexed_at, CASE
        WHEN 'UNION' IN words THEN 'sqli' WHEN 'script' IN words THEN 'xss' WHEN 'passwd' IN words THEN 'traversal'
    END
    FROM parsed_requests
)
SELECT
    log_type, time_bucket(INTERVAL 5 SECOND, ts) AS window_start,
    coalesce(string_agg(DISTINCT prediction, ' ' ORDER BY prediction) FILTER (detector = 'current'), '') AS current_attacks,
    coalesce(string_agg(DISTINCT prediction, ' ' ORDER BY prediction) FILTER (detector = 'legacy'), '') AS legacy_attacks,
    coalesce(string_agg(DISTINCT prediction, ' ' ORDER BY prediction) FILTER (detector = 'rule'), '') AS rule_attacks,
    count(*) FILTER (detector = 'current') AS n_current, count(*) FILTER (detector = 'legacy') AS n_legacy,
    count(*) FILTER (detector = 'rule') AS n_rule,
    current_attacks = legacy_attacks AND legacy_attacks = rule_attacks AS all_agree
FROM labelled
WHERE prediction <> 'clean' AND indexed_at <= window_start + INTERVAL 10 SECOND
GROUP BY log_type, window_start
