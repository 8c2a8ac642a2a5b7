SELECT
    event_key, coalesce(host, '') AS host, coalesce(log_name, '') AS log_name, coalesce(level, '') AS level,
    coalesce(event_id, 0) AS event_id, coalesce(process_id, 0) AS process_id
FROM log_events
WHERE shipper = 'winlogbeat'
