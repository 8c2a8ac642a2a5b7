SELECT * EXCLUDE (best), best.class_id, -best.deficit AS score, coalesce(best.prediction, 'unknown') AS prediction
FROM (
    SELECT request_features.*, list_min([
        {
            'deficit': -(c.base + c.per_second * coalesce(request_gap, 0)),
            'class_id': c.class_id, 'prediction': c.prediction
        }
        FOR c IN classes
    ]) AS best
    FROM request_features
    LEFT JOIN (SELECT * FROM request_class_scores WHERE NOT is_legacy) USING (event_key)
)
