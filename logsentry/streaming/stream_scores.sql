SELECT log_type, event_key, ts, NULL::INTEGER AS revision, class_id, score, prediction FROM live_labels
