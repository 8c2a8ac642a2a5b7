WITH labelled AS (
    SELECT 'DB' AS log_type, coalesce(prediction, 'unknown') AS prediction
    FROM database_lines
    LEFT JOIN (SELECT * FROM line_winners WHERE is_legacy) USING (event_key)
    UNION ALL
    SELECT 'IIS', coalesce(list_min([
        (-(c.base + c.per_second * coalesce(request_gap % 86400, 0)), c.class_id, c.prediction) FOR c IN classes
    ])[3], 'unknown')
    FROM request_features
    LEFT JOIN (SELECT * FROM request_class_scores WHERE is_legacy) USING (event_key)
)
SELECT log_type, string_agg(DISTINCT prediction, ' ' ORDER BY prediction) AS attacks, count(*) AS n_events
FROM labelled
WHERE prediction <> 'clean'
GROUP BY log_type
