SELECT
    poll_id, poll.log_type, range_start, range_end, count(*) FILTER (indexed_at <= woke_at) AS n_seen,
    count(*) FILTER (indexed_at > woke_at) AS n_late, n_seen = 0 AS no_data
FROM polled_ranges AS poll
LEFT JOIN monitored_events AS hit ON hit.log_type = poll.log_type AND ts >= range_start AND ts < range_end
GROUP BY poll_id, poll.log_type, range_start, range_end
