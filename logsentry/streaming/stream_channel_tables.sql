SELECT
    channel, coalesce(ts::DATE::VARCHAR, 'undated') AS log_day, count(*) AS n_rows,
    count(DISTINCT event_key) AS n_documents,
    coalesce(sum(len([
        cell FOR cell IN map_values(event_data) IF cell = '' OR channel = 'security' AND coalesce(cell, '-') = '-'
    ])), 0)::BIGINT AS n_blank
FROM (SELECT *, lower(regexp_extract(log_name, 'System$|Security$|^Application$')) AS channel FROM log_events)
WHERE channel <> ''
GROUP BY ALL
