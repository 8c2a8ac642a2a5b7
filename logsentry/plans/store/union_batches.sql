SELECT shipper, event_key, log_name, event_id, source, byte_offset FROM log_events
