SELECT event_key, client_ip, server_time, CASE WHEN client_ip IS NOT NULL AND server_time IS NOT NULL THEN
    coalesce(epoch(server_time - lag(server_time) OVER (
        PARTITION BY client_ip, time_bucket(INTERVAL 5 SECOND, indexed_at) ORDER BY server_time, event_key
    )) % 86400, -999)
END AS request_gap
FROM parsed_requests
