-- The score of every class for every distinct line, under the current and the legacy features.
SELECT is_legacy, event_key, class_id, coalesce(label, 'unknown') AS prediction, sum(weight::DOUBLE * CASE feature
    WHEN 'bias' THEN 1 WHEN 'is_select' THEN is_select WHEN 'is_create' THEN is_create
    WHEN 'is_insert' THEN is_insert WHEN 'is_alter' THEN is_alter WHEN 'is_drop' THEN is_drop
    WHEN 'cleaned_length' THEN cleaned_length WHEN 'has_sleep' THEN has_sleep WHEN 'complexity' THEN complexity
    WHEN 'has_comment' THEN has_comment WHEN 'has_hex' THEN has_hex WHEN 'repeats' THEN repeats ELSE 0
END) AS score
FROM (
    SELECT false AS is_legacy, * FROM sql_features
    UNION BY NAME
    SELECT true AS is_legacy, * FROM sql_features_legacy
)
JOIN (SELECT * FROM model_weights LEFT JOIN class_labels USING (log_type, class_id)) ON log_type = 'DB'
GROUP BY ALL
