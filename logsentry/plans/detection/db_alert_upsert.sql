SELECT
    window_start, string_agg(DISTINCT prediction, ' ' ORDER BY prediction) AS attacks, count(*) AS n_events,
    count(*) FILTER (indexed_at > window_start + INTERVAL 10 SECOND) AS n_late,
    CASE n_late WHEN 0 THEN 'kept' WHEN n_events THEN 'inserted' ELSE 'updated' END AS outcome
FROM (SELECT *, time_bucket(INTERVAL 5 SECOND, ts) AS window_start FROM scored_lines)
WHERE prediction <> 'clean' AND ts IS NOT NULL
GROUP BY window_start
