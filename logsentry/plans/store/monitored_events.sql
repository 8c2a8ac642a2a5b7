SELECT CASE WHEN shipper = 'filebeat' THEN 'DB' ELSE 'IIS' END AS log_type, *
FROM log_events
WHERE contains(log_name, 'IIS-Logging') OR ends_with(source, 'general.log')
