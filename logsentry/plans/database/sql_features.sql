SELECT
    event_key, ts, is_select, is_create, is_insert, is_alter, is_drop, cleaned_length, has_sleep,
    complexity, has_comment, has_hex, repeats
FROM line_features
