WITH attempts AS (
    SELECT *, lower(event_data['TargetUserName']) AS account FROM located_security_events WHERE account NOT IN ('', '-')
)
SELECT
    success.event_key, host, account, success.ts, success.event_data['IpAddress'] AS source_ip,
    count(*) AS n_failures, min(failure.ts) AS first_failure
FROM attempts AS success
JOIN attempts AS failure USING (host, account)
WHERE success.event_id = 4624 AND failure.event_id = 4625
    AND failure.ts BETWEEN success.ts - INTERVAL 600 SECOND AND success.ts
GROUP BY ALL
HAVING count(*) >= 5
