SELECT
    log_type, event_key, ts,
    CASE
        WHEN ts >= '2024-06-07 13:30' THEN 2 WHEN ts >= '2024-06-05 14:30' THEN 3
        WHEN ts >= '2024-06-04 18:00' THEN 4 ELSE 1
    END AS run_no,
    host, shipper_version, indexed_at, byte_offset, request_gap, score, prediction
FROM (
    SELECT 'IIS' AS log_type, event_key, coalesce(request_gap, 0) AS request_gap, score, prediction FROM scored_requests
    UNION ALL
    SELECT 'DB', event_key, NULL, score, prediction FROM scored_lines
)
JOIN (
    SELECT DISTINCT log_type, event_key, ts, host, beat.version AS shipper_version, indexed_at, byte_offset
    FROM monitored_events
) USING (log_type, event_key)
