SELECT log_type, event_key, ts, if(last_chance IS NULL, 'outage', 'late') AS reason, prediction
FROM (
    SELECT *, (
        SELECT max(woke_at) FROM polled_ranges AS poll
        WHERE poll.log_type = hit.log_type AND hit.ts >= range_start AND hit.ts < range_end
    ) AS last_chance
    FROM scored_events AS hit
)
WHERE ts IS NOT NULL AND (last_chance IS NULL OR indexed_at > last_chance)
