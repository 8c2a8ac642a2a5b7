WITH marked AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY host ORDER BY ts) > INTERVAL 300 SECOND AS after_pause
    FROM scored_events
    WHERE prediction <> 'clean' AND host IS NOT NULL AND ts IS NOT NULL
)
SELECT
    host, min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) FILTER (log_type = 'IIS') AS n_web, count(*) FILTER (log_type = 'DB') AS n_db,
    string_agg(DISTINCT prediction, ' ' ORDER BY prediction) AS attacks
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY host ORDER BY ts) AS incident FROM marked)
GROUP BY host, incident
