SELECT
    account, privilege, count(*) AS n_events, count(*) FILTER (event_id = 4672) AS n_granted,
    count(DISTINCT host) AS n_hosts, min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) OVER (PARTITION BY privilege) AS n_holders
FROM (
    SELECT DISTINCT
        event_key, event_id, host, ts, lower(event_data['SubjectUserName']) AS account,
        unnest(regexp_extract_all(event_data['PrivilegeList'], '[^[:space:]]+')) AS privilege
    FROM security_events
)
WHERE account NOT IN ('', '-') AND privilege <> '-'
GROUP BY account, privilege
