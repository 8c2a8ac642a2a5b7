SELECT event_key, ts, host, source FROM log_events WHERE shipper = 'filebeat'
