WITH labelled AS (
    SELECT 'DB' AS log_type, event_key, is_legacy, prediction
    FROM database_lines
    LEFT JOIN line_winners USING (event_key)
    UNION ALL
    SELECT 'IIS', event_key, is_legacy, list_min([
        (-(c.base + c.per_second * coalesce(if(is_legacy, request_gap % 86400, request_gap), 0)),
            c.class_id, c.prediction)
        FOR c IN classes
    ])[3]
    FROM request_features
    LEFT JOIN request_class_scores USING (event_key)
    WHERE NOT is_copy
), compared AS (
    SELECT
        log_type, coalesce(min(prediction) FILTER (is_legacy), 'unknown') AS old_prediction,
        coalesce(min(prediction) FILTER (NOT is_legacy), 'unknown') AS new_prediction
    FROM labelled
    GROUP BY log_type, event_key
)
SELECT *, count(*) AS n_events, count(*) / sum(count(*)) OVER (PARTITION BY log_type) AS share
FROM compared
GROUP BY log_type, old_prediction, new_prediction
