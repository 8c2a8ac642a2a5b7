SELECT shipper, event_key, time_text, ts FROM log_events
