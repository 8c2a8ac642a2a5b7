SELECT
    log_type, time_bucket(INTERVAL 5 SECOND, ts) AS window_start,
    string_agg(DISTINCT prediction, ' ' ORDER BY prediction) AS attacks, count(*) AS n_events
FROM drop_benign
WHERE ts IS NOT NULL
GROUP BY ALL
