SELECT log_type, event_key, ts, prediction FROM scored_events WHERE prediction <> 'clean'
