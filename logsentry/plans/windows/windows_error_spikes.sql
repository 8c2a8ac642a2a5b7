WITH hourly AS (
    SELECT
        host, if(log_name = 'Application', log_name, 'System') AS channel, date_trunc('hour', ts) AS hour_start,
        count(DISTINCT event_key) AS n_errors, count(DISTINCT event_id) AS n_codes
    FROM log_events
    WHERE level IN ('Error', 'Critical') AND host IS NOT NULL AND ts IS NOT NULL
        AND (log_name = 'Application' OR ends_with(log_name, 'System'))
    GROUP BY ALL
)
SELECT host, channel, hour_start, n_errors, coalesce(sum(n_errors) OVER (
    PARTITION BY host, channel ORDER BY hour_start
    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
), 0)::BIGINT AS n_before, n_codes
FROM hourly
QUALIFY n_errors >= 5 AND n_errors * 8 > n_before
