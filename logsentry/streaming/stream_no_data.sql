WITH heard AS (
    SELECT log_type, time_bucket(INTERVAL 5 SECOND, ts) AS window_start
    FROM monitored_events
    WHERE indexed_at <= window_start + INTERVAL 10 SECOND
), due AS (
    SELECT unnest(range(
        time_bucket(INTERVAL 5 SECOND, min(indexed_at)), max(indexed_at) - INTERVAL 10 SECOND, INTERVAL 5 SECOND
    )) AS window_start
    FROM log_events
)
SELECT
    log_type, window_start, window_start + INTERVAL 5 SECOND AS window_end,
    log_type || ': No Data for the time period ' || strftime(window_start, '%Y-%m-%dT%H:%M:%S')
        || ' - ' || strftime(window_end, '%Y-%m-%dT%H:%M:%S') || '.' || chr(10) AS message
FROM (SELECT unnest(['IIS', 'DB']) AS log_type, window_start FROM due)
ANTI JOIN heard USING (log_type, window_start)
