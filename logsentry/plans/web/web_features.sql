SELECT
    event_key, ts,
    array_to_string([if(port = server_port, '1', '0') FOR port IN ports], '') AS port_flags,
    array_to_string([if(contains(status, code), '1', '0') FOR code IN codes], '') AS status_flags,
    array_to_string([if(list_contains(words, term), '1', '0') FOR term IN terms], '') AS term_flags,
    coalesce(request_gap, 0) AS request_gap, coalesce(request_bytes, 0) AS request_bytes,
    coalesce(response_bytes, 0) AS response_bytes, unknown_agent, unusual_method
FROM request_features
JOIN flag_items ON true
