WITH decoded AS (
    SELECT
        event_key, ts, host, client_ip, words, request_gap,
        list_reduce(list_resize([replace(uri_query, '+', ' ')], 65, ''), lambda text, layer: to_json(
            text.regexp_replace('%([[:xdigit:]]{2})', chr(1) || '\1', 'g')
                .replace('%', '%25').replace(chr(1), '%').url_decode()
        ).regexp_replace('%[uU]([[:xdigit:]]{4})', '\\u\1', 'g').json_extract_string('$')) AS decoded_query,
        regexp_extract_all(decoded_query, '[\pL\pN_]+') AS decoded_words, row_number() OVER () AS row_no
    FROM scored_requests
    WHERE prediction = 'clean' AND contains(uri_query, '%')
), rescored AS (
    SELECT *, c.base + c.per_second * coalesce(request_gap, 0) + (
        SELECT coalesce(sum(weight * (
            list_contains(decoded_words, substr(feature, 6))::INTEGER
            - list_contains(words, substr(feature, 6))::INTEGER
        )), 0)
        FROM model_weights
        WHERE log_type = 'IIS' AND class_id = c.class_id AND feature IN (SELECT 'term_' || term FROM uri_vocabulary)
    ) AS score
    FROM (
        SELECT decoded.*, unnest(classes) AS c
        FROM decoded
        JOIN request_class_scores USING (event_key)
        WHERE NOT is_legacy
    )
)
SELECT event_key, ts, host, client_ip, decoded_query, c.prediction
FROM rescored
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY score DESC, c.class_id) = 1 AND c.prediction <> 'clean'
