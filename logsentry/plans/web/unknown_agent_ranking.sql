SELECT *, row_number() OVER (ORDER BY n_clients DESC, n_requests DESC, user_agent) AS agent_no
FROM (
    SELECT
        coalesce(user_agent, '') AS user_agent, count(*) AS n_requests, count(DISTINCT client_ip) AS n_clients,
        count(*) FILTER (contains(status, '404')) AS n_not_found, min(ts) AS first_ts
    FROM request_features
    WHERE unknown_agent = 1 AND NOT is_copy
    GROUP BY 1
)
