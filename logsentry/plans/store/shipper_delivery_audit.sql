SELECT
    host, log_name, min(record_number) AS first_record, max(record_number) AS last_record,
    count(DISTINCT record_number) AS n_records, count(*) FILTER (hole > 0) AS n_holes,
    last_record - first_record + 1 - n_records AS n_missing, greatest(max(hole), 0) AS longest_hole,
    count(DISTINCT event_key) - n_records AS n_resent, count(*) - count(DISTINCT event_key) AS n_copies
FROM (
    SELECT *, record_number - lag(record_number) OVER (PARTITION BY host, log_name ORDER BY record_number) - 1 AS hole
    FROM log_events
    WHERE host IS NOT NULL AND log_name IS NOT NULL AND record_number IS NOT NULL
)
GROUP BY host, log_name
