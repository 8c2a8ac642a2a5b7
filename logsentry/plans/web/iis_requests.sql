SELECT
    event_key, ts, server_time, request_gap, client_ip, request_bytes, response_bytes,
    server_ip, method, uri_query, uri_stem, cookie, referer, user_agent_raw, server_port, status
FROM request_features
