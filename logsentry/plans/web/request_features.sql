SELECT
    *,
    CASE WHEN client_ip IS NOT NULL AND server_time IS NOT NULL
        THEN coalesce(epoch(server_time - lag(server_time) OVER in_order), -999) END AS request_gap,
    lag(event_key) OVER in_order IS NOT DISTINCT FROM event_key AS is_copy,
    CASE WHEN user_agent IN (SELECT user_agent FROM allowed_agents) THEN 0 ELSE 1 END AS unknown_agent,
    CASE WHEN method IN ('GET', 'POST', 'PUT', 'PATCH', 'DELETE') THEN 0 ELSE 1 END AS unusual_method
FROM parsed_requests
WINDOW in_order AS (PARTITION BY client_ip ORDER BY server_time, event_key)
