SELECT *, CASE
    WHEN client_ip IS NULL OR server_time IS NULL OR server_time < latest THEN NULL
    ELSE coalesce(epoch(server_time - latest), -999)
END AS request_gap
FROM (
    SELECT *, max(server_time) OVER (
        PARTITION BY client_ip ORDER BY time_bucket(INTERVAL 5 SECOND, indexed_at), server_time, event_key
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS latest
    FROM parsed_requests
)
