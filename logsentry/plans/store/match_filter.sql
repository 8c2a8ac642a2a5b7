SELECT event_key, ts, event_id FROM log_events WHERE log_name = 'Application'
