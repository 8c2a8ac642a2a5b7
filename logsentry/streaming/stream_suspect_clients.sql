SELECT
    client_ip, count(*) AS n_suspect, min(ts) AS first_ts, max(ts) AS last_ts,
    last(uri_query ORDER BY ts, event_key) AS last_query, n_suspect >= 3 AS is_blocked
FROM parsed_requests
WHERE is_suspect AND client_ip IS NOT NULL AND ts IS NOT NULL
GROUP BY client_ip
