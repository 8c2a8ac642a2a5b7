SELECT
    log_type, event_key, ts,
    max(ts) OVER (
        PARTITION BY log_type ORDER BY time_bucket(INTERVAL 5 SECOND, indexed_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 5 SECOND PRECEDING
    ) AS frontier,
    epoch_us(frontier) - epoch_us(ts) AS behind_us
FROM monitored_events
QUALIFY behind_us > 5000000
