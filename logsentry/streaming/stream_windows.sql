SELECT
    log_type, window_start, window_start + INTERVAL 5 SECOND AS window_end, count(*) AS n_hits,
    max(indexed_at) AS last_indexed
FROM (SELECT *, time_bucket(INTERVAL 5 SECOND, ts) AS window_start FROM monitored_events WHERE ts IS NOT NULL)
GROUP BY log_type, window_start
