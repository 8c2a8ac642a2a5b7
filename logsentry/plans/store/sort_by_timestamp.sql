SELECT shipper, event_key, ts FROM log_events ORDER BY ts NULLS LAST, event_key, shipper
