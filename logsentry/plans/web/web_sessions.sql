WITH numbered AS (
    SELECT *, sum((request_gap > 1800 OR request_gap = -999)::INTEGER) OVER (
        PARTITION BY client_ip ORDER BY server_time, event_key
    )::BIGINT AS session_no
    FROM request_features
    WHERE request_gap IS NOT NULL AND NOT is_copy
)
SELECT
    client_ip, session_no, min(server_time) AS started, max(server_time) AS ended, count(*) AS n_requests,
    count(DISTINCT uri_stem) AS n_paths, count(*) FILTER (left(status, 1) IN ('4', '5')) AS n_errors,
    first(uri_stem ORDER BY server_time, event_key) AS entry_path,
    last(uri_stem ORDER BY server_time, event_key) AS exit_path
FROM numbered
GROUP BY client_ip, session_no
