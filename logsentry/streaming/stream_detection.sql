WITH timed AS (
    SELECT
        *, time_bucket(INTERVAL 5 SECOND, ts) AS window_start,
        indexed_at > window_start + INTERVAL 10 SECOND AS is_late, NOT is_late AND prediction <> 'clean' AS alarms
    FROM live_labels
    WHERE ts IS NOT NULL
)
SELECT
    log_type, window_start, count(*) FILTER (NOT is_late) AS n_on_time, count(*) FILTER (is_late) AS n_late,
    count(*) FILTER (alarms) AS n_events,
    coalesce(string_agg(DISTINCT prediction, ' ' ORDER BY prediction) FILTER (alarms), '') AS attacks,
    CASE WHEN n_on_time = 0 THEN 'no_data' WHEN n_events > 0 THEN 'alert' ELSE 'clean' END AS status
FROM timed
GROUP BY log_type, window_start
