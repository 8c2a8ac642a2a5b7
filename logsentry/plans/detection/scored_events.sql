SELECT 'IIS' AS log_type, event_key, ts, indexed_at, host, class_id, prediction FROM scored_requests
UNION ALL
SELECT 'DB', event_key, ts, indexed_at, host, class_id, prediction FROM scored_lines
