SELECT event_key, log_name, source, CASE
    WHEN contains(log_name, 'IIS-Logging') THEN 'IIS'
    WHEN ends_with(source, 'general.log') THEN 'DB'
    WHEN ends_with(log_name, 'System') THEN 'System'
    WHEN ends_with(log_name, 'Security') THEN 'Security'
END AS channel
FROM log_events
WHERE channel IS NOT NULL
