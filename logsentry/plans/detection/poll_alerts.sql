WITH seen_requests AS (
    SELECT poll_id, event_key, if(client_ip IS NULL OR server_time IS NULL, 0, coalesce(epoch(
        server_time - lag(server_time) OVER (PARTITION BY poll_id, client_ip ORDER BY server_time, event_key)
    ), -999)) AS gap
    FROM parsed_requests
    JOIN polled_ranges ON log_type = 'IIS' AND ts >= range_start AND ts < range_end AND indexed_at <= woke_at
), labelled AS (
    SELECT poll_id, coalesce(
        list_min([(-(c.base + c.per_second * gap), c.class_id, c.prediction) FOR c IN classes])[3], 'unknown'
    ) AS prediction
    FROM seen_requests
    LEFT JOIN (SELECT * FROM request_class_scores WHERE NOT is_legacy) USING (event_key)
    UNION ALL
    SELECT poll_id, prediction
    FROM scored_lines
    JOIN polled_ranges ON log_type = 'DB' AND ts >= range_start AND ts < range_end AND indexed_at <= woke_at
)
SELECT
    poll_id, log_type, range_start, range_end,
    string_agg(DISTINCT prediction, ' ' ORDER BY prediction) AS attacks, count(*) AS n_events,
    'ALERT! ' || log_type || ' has detected attacks.' AS subject,
    log_type || ' has detected the following attacks: ' || attacks || chr(10) AS body
FROM labelled
JOIN polled_ranges USING (poll_id)
WHERE prediction <> 'clean'
GROUP BY poll_id, log_type, range_start, range_end
