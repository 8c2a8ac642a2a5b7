WITH observed AS (
    SELECT log_type, time_bucket(INTERVAL 5 SECOND, ts) AS window_start FROM monitored_events
), windows AS (
    SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 5 SECOND)) AS window_start
    FROM observed
)
SELECT
    log_type, window_start, window_start + INTERVAL 5 SECOND AS window_end,
    log_type || ': No Data for the time period ' || strftime(window_start, '%Y-%m-%dT%H:%M:%S')
        || ' - ' || strftime(window_end, '%Y-%m-%dT%H:%M:%S') || '.' || chr(10) AS message
FROM (SELECT unnest(['IIS', 'DB']) AS log_type, window_start FROM windows)
ANTI JOIN observed USING (log_type, window_start)
