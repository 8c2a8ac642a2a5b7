SELECT
    event_key, ts, source, message, server_time, entry_field, query, where_clause, text, words,
    first_word AS command,
    contains(lower(first_word), 'select')::INTEGER AS is_select,
    contains(lower(first_word), 'update')::INTEGER AS is_update,
    contains(lower(first_word), 'create')::INTEGER AS is_create,
    contains(lower(first_word), 'delete')::INTEGER AS is_delete,
    contains(lower(first_word), 'insert')::INTEGER AS is_insert,
    contains(lower(first_word), 'alter')::INTEGER AS is_alter,
    contains(lower(first_word), 'drop')::INTEGER AS is_drop,
    regexp_replace(text, '[[:punct:]]', '', 'g') AS cleaned_query,
    length(cleaned_query)::INTEGER AS cleaned_length,
    regexp_matches(text, 'SLEEP|WAITFOR|DELAY|sleep')::INTEGER AS has_sleep,
    list_sum([len(string_split(text, keyword)) - 1 FOR keyword IN [
        'FROM', 'SELECT', 'INSERT', 'UPDATE', 'MERGE', 'JOIN', 'WHERE', 'GROUP BY', 'ORDER BY', 'WHEN', 'UNION'
    ]])::INTEGER AS complexity,
    regexp_matches(text, '--|/\*|\*/')::INTEGER AS has_comment,
    (len([word FOR word IN words IF regexp_full_match(word, '(0[xX])?[[:xdigit:]]+')
        AND regexp_matches(word, '[0-9]') AND regexp_matches(word, '[[:alpha:]]')]) > 0)::INTEGER AS has_hex,
    coalesce(list_max(map_values(list_histogram(
        list_filter(words, lambda word, place: word = words[place + 1])
    ))) + 1, 0)::INTEGER AS repeats
FROM (
    SELECT
        *, coalesce(query, '') AS text, coalesce(command, '') AS first_word,
        regexp_extract_all(coalesce(query, ''), '[\pL\pN_]+') AS words
    FROM database_lines
)
