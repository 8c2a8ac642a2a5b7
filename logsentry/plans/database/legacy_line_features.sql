SELECT
    event_key, ts, source, message, server_time, query, where_clause,
    coalesce(CASE WHEN contains(entry_field, ' ') THEN substr(entry_field, strpos(entry_field, ' '))
        ELSE right(entry_field, 1) END, '') AS entry_type,
    first_word AS command,
    contains(lower(first_word), 'select')::INTEGER AS is_select,
    contains(lower(first_word), 'update')::INTEGER AS is_update,
    contains(lower(first_word), 'create')::INTEGER AS is_create,
    contains(lower(first_word), 'selete')::INTEGER AS is_delete,
    contains(lower(first_word), 'insert')::INTEGER AS is_insert,
    contains(lower(first_word), 'alter')::INTEGER AS is_alter,
    contains(lower(first_word), 'drop')::INTEGER AS is_drop,
    cleaned_length, contains(text, 'SLEEP')::INTEGER AS has_sleep, complexity,
    contains(text, '--')::INTEGER AS has_comment, has_hex, repeats
FROM (
    SELECT *, CASE WHEN contains(text, ' ') THEN split_part(text, ' ', 1) ELSE left(text, -1) END AS first_word
    FROM line_features
)
