SELECT event_key, ts, class_id, score, prediction FROM scored_lines
