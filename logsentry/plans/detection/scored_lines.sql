SELECT event_key, ts, indexed_at, host, class_id, score, coalesce(prediction, 'unknown') AS prediction
FROM database_lines
LEFT JOIN (SELECT * FROM line_winners WHERE NOT is_legacy) USING (event_key)
