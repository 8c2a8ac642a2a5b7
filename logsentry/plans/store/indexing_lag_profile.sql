SELECT
    shipper, host, count(*) AS n_documents,
    count(*) FILTER (delay < 0) AS n_early, count(*) FILTER (delay > 5000000) AS n_slow,
    list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_us,
    list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_us,
    max(delay) AS max_us
FROM (
    SELECT DISTINCT shipper, event_key, coalesce(host, '') AS host, epoch_us(indexed_at) - epoch_us(ts) AS delay
    FROM log_events
    WHERE ts IS NOT NULL
)
GROUP BY shipper, host
