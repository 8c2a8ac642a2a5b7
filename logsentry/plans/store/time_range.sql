SELECT shipper, event_key, ts
FROM log_events
WHERE ts >= '2024-06-04 12:00:00' AND ts < '2024-06-09 00:00:00'
