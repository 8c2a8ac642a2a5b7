WITH marked AS (
    SELECT DISTINCT log_type, marker, event_key, host, ts
    FROM (SELECT *, unnest(['UNION', 'SLEEP']) AS marker FROM monitored_events)
    WHERE contains(coalesce(message, event_data['cs-uri-query']), marker) AND indexed_at <= ts + INTERVAL 1 HOUR
)
SELECT marker, web.event_key AS web_event_key, db.event_key AS db_event_key, host, web.ts AS web_ts, db.ts AS db_ts
FROM marked AS web
JOIN marked AS db USING (marker, host)
WHERE web.log_type = 'IIS' AND db.log_type = 'DB' AND abs(epoch_us(web.ts) - epoch_us(db.ts)) <= 5000000
