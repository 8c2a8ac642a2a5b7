SELECT
    log_type, host, ts AS silent_from, coalesce(resumed, log_end) AS silent_to,
    epoch_us(silent_to) - epoch_us(ts) AS silent_us, resumed IS NULL AS is_open
FROM (
    SELECT *, lead(ts) OVER (PARTITION BY log_type, host ORDER BY ts) AS resumed, max(ts) OVER () AS log_end
    FROM monitored_events
    WHERE host IS NOT NULL AND ts IS NOT NULL
)
WHERE silent_us > 900000000
