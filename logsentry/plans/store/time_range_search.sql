SELECT search_name, event_key, index_name, ts, coalesce(log_name, source) AS channel
FROM (
    SELECT *, unnest([
        CASE WHEN length(log_name) = 8 AND ends_with(log_name, 'ecurity') THEN 'security' END,
        CASE WHEN contains(log_name, 'System') THEN 'system' END,
        CASE WHEN log_name = 'Application' THEN 'application' END,
        CASE WHEN contains(source, '\general.log') THEN 'general' END
    ]) AS search_name
    FROM log_events
    WHERE ts >= '2024-06-04 12:00:00' AND ts < '2024-06-09 00:00:00'
)
WHERE search_name IS NOT NULL
