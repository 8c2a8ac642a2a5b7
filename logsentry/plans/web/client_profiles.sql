SELECT
    client_ip, count(*) AS n_requests, count(*) FILTER (prediction <> 'clean') AS n_attacks,
    coalesce(string_agg(DISTINCT prediction, ' ' ORDER BY prediction) FILTER (prediction <> 'clean'), '') AS attacks,
    count(DISTINCT uri_stem) AS n_paths, sum(unknown_agent)::BIGINT AS n_unknown_agent,
    sum(unusual_method)::BIGINT AS n_unusual_method, sum(coalesce(response_bytes, 0))::BIGINT AS response_bytes,
    min(server_time) AS first_seen, max(server_time) AS last_seen,
    median(request_gap) FILTER (request_gap <> -999) AS median_gap
FROM scored_requests
WHERE client_ip IS NOT NULL
GROUP BY client_ip
