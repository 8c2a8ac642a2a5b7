SELECT
    event_key, ts, indexed_at, host, event_data,
    CASE WHEN regexp_full_match(event_data['date'], '\d{4}-\d\d-\d\d')
        AND regexp_full_match(event_data['time'], '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        THEN TRY_CAST(event_data['date'] || ' ' || event_data['time'] AS TIMESTAMP) END AS server_time,
    event_data['c-ip'] AS client_ip,
    TRY_CAST(regexp_extract(event_data['cs-bytes'], '^\d{1,18}$') AS BIGINT) AS request_bytes,
    TRY_CAST(regexp_extract(event_data['sc-bytes'], '^\d{1,18}$') AS BIGINT) AS response_bytes,
    event_data['s-ip'] AS server_ip, event_data['cs-method'] AS method,
    event_data['cs-uri-query'] AS uri_query, event_data['cs-uri-stem'] AS uri_stem,
    event_data['csCookie'] AS cookie, event_data['csReferer'] AS referer,
    event_data['csUser-Agent'] AS user_agent_raw, event_data['s-port'] AS server_port,
    event_data['sc-status'] AS status,
    replace(regexp_replace(user_agent_raw, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '+', ' ') AS user_agent,
    regexp_extract_all(coalesce(uri_query, ''), '[\pL\pN_]+') AS words,
    list_has_any(words, ['UNION', 'script', 'passwd']) AS is_suspect
FROM log_events
WHERE contains(log_name, 'IIS-Logging')
