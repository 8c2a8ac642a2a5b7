WITH RECURSIVE hops AS (
    SELECT lower(event_data['WorkstationName']) AS origin, lower(host) AS target, ts
    FROM located_security_events
    WHERE event_id = 4624 AND event_data['LogonType'] IN ('3', '10')
), visits AS (
    SELECT lower(host) AS host, ts, true AS is_breach
    FROM parsed_requests
    WHERE host IS NOT NULL AND ts IS NOT NULL AND status = '200' AND regexp_matches(uri_query, 'passwd|UNION')
    UNION
    SELECT target, hops.ts, false FROM visits JOIN hops ON origin = host AND hops.ts >= visits.ts
)
SELECT host, min(ts) AS reached_at, first(is_breach ORDER BY ts, is_breach DESC) AS is_entry
FROM visits
GROUP BY host
