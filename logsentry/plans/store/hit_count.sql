SELECT
    ['channel', 'index', 'all'][grouping(of_index) + grouping(of_channel) + 1] AS scope,
    coalesce(of_index, '') AS index_name, coalesce(of_channel, '') AS channel,
    count(*) AS n_hits, count(DISTINCT (shipper, event_key)) AS n_documents,
    count(*) - count(ts) AS n_undated, min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT shipper, event_key, ts, index_name AS of_index, coalesce(log_name, source, '') AS of_channel
    FROM log_events
)
GROUP BY ROLLUP (of_index, of_channel)
HAVING count(*) > 0
