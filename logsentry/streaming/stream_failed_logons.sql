SELECT
    source_ip, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
    count(DISTINCT event_key) AS n_failures, count(DISTINCT lower(event_data['TargetUserName'])) AS n_accounts
FROM (
    SELECT
        *, event_data['IpAddress'] AS source_ip,
        time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5])) AS window_start
    FROM security_events
    WHERE event_id = 4625 AND ts IS NOT NULL
)
WHERE source_ip NOT IN ('', '-')
GROUP BY source_ip, window_start
HAVING n_failures >= 5
