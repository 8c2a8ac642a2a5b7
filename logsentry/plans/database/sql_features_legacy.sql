SELECT
    event_key, ts, entry_type, command, is_select, is_create, is_insert, is_alter, is_drop,
    cleaned_length, has_sleep, complexity, has_comment, has_hex, repeats
FROM legacy_line_features
