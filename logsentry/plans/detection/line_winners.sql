SELECT * FROM line_class_scores
QUALIFY row_number() OVER (PARTITION BY is_legacy, event_key ORDER BY score DESC, class_id) = 1
