SELECT 'DB' AS log_type, event_key, ts, indexed_at, class_id, score, prediction FROM scored_lines
UNION ALL
SELECT 'IIS', event_key, ts, indexed_at, best[2], -best[1], coalesce(best[3], 'unknown')
FROM (
    SELECT *, list_min([
        (-(c.base + c.per_second * coalesce(request_gap, 0)), c.class_id, c.prediction) FOR c IN classes
    ]) AS best
    FROM arriving_requests
    LEFT JOIN (SELECT * FROM request_class_scores WHERE NOT is_legacy) USING (event_key)
)
