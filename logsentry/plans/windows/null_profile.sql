SELECT
    field, n_events - count(raw_value) AS n_missing, n_missing / n_events AS missing_share,
    row_number() OVER (ORDER BY count(raw_value) DESC, field)::INTEGER AS field_no
FROM security_cells
JOIN (SELECT count(*) AS n_events FROM security_events) ON true
GROUP BY field, n_events
