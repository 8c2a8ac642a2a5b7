WITH dated AS (
    SELECT DISTINCT ON (event_key) log_name, event_data, ts < '2024-06-07' AS is_before
    FROM log_events
    WHERE log_name IS NOT NULL AND ts IS NOT NULL
), totals AS (
    SELECT log_name, count(*) FILTER (is_before) AS all_before, count(*) FILTER (NOT is_before) AS all_after
    FROM dated
    GROUP BY log_name
)
SELECT
    log_name, field, count(*) FILTER (is_before) AS n_before, count(*) FILTER (NOT is_before) AS n_after,
    n_before / nullif(all_before, 0) AS share_before, n_after / nullif(all_after, 0) AS share_after,
    CASE WHEN n_before = 0 THEN 'added' WHEN n_after = 0 THEN 'removed' ELSE 'kept' END AS drift
FROM (SELECT log_name, is_before, unnest(map_keys(event_data)) AS field FROM dated)
JOIN totals USING (log_name)
GROUP BY log_name, field, all_before, all_after
