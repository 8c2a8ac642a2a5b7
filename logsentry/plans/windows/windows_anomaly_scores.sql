WITH kinds AS (
    SELECT DISTINCT event_key, host, ts, log_name, event_id, ts < '2024-06-08' AS in_baseline
    FROM log_events
    WHERE host IS NOT NULL AND ts IS NOT NULL AND event_id IS NOT NULL
        AND (log_name = 'Application' OR ends_with(log_name, 'System') OR ends_with(log_name, 'Security'))
), counted AS (
    SELECT
        *, count(*) FILTER (in_baseline) OVER (PARTITION BY host) AS n,
        count(*) FILTER (in_baseline) OVER (PARTITION BY host, log_name, event_id) AS c,
        (SELECT count(DISTINCT (log_name, event_id)) FROM kinds WHERE in_baseline) AS k
    FROM kinds
)
SELECT
    host, date_trunc('hour', ts) AS hour_start, count(*) AS n_events, count(*) FILTER (c = 0) AS n_unseen,
    avg(ln((n + k + 1) / (c + 1))) AS mean_surprise, max(ln((n + k + 1) / (c + 1))) AS max_surprise
FROM counted
WHERE NOT in_baseline
GROUP BY ALL
