SELECT
    event_key, ts,
    array_to_string([if(port = server_port, '1', '0') FOR port IN ports], '') AS port_flags,
    array_to_string([if(contains(method, code), '1', '0') FOR code IN codes], '') AS status_flags,
    array_to_string(
        [if(list_contains(regexp_extract_all(method, '[\pL\pN_]+'), term), '1', '0') FOR term IN terms], ''
    ) AS term_flags,
    coalesce(request_gap % 86400, 0) AS request_gap, coalesce(request_bytes, 0) AS request_bytes,
    coalesce(response_bytes, 0) AS response_bytes, unknown_agent,
    CASE WHEN request_gap IS NULL OR ts IS NULL THEN 0 ELSE coalesce(epoch(server_time - lag(server_time) OVER (
        PARTITION BY client_ip, time_bucket(INTERVAL 5 SECOND, ts) ORDER BY server_time, event_key, is_copy
    )) % 86400, -999) END AS window_gap
FROM request_features
JOIN flag_items ON true
