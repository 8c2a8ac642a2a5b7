SELECT log_type, event_key, class_id FROM scored_events
