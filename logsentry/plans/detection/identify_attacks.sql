SELECT log_type, string_agg(DISTINCT prediction, ' ' ORDER BY prediction) AS attacks, count(*) AS n_events
FROM drop_benign
GROUP BY log_type
