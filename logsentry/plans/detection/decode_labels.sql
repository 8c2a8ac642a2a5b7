SELECT log_type, event_key, class_id, prediction FROM scored_events
