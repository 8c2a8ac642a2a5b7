WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY ts DESC NULLS LAST, event_key) AS row_no
    FROM log_events
    WHERE log_name = 'Application'
), candidates AS (
    SELECT unnest(['log_name', 'event_id', 'record_number', 'level']) AS column_name, unnest([1, 2, 3, 4]) AS place
    UNION
    SELECT 'data_' || unnest(map_keys(event_data)), 5 FROM numbered
), kept AS (
    SELECT column_name, row_number() OVER (ORDER BY place, column_name)::INTEGER AS column_no
    FROM (SELECT * FROM candidates ORDER BY place DESC, column_name DESC LIMIT 27)
)
SELECT row_no, event_key, ts, process_id, column_no, column_name, coalesce(CASE column_name
    WHEN 'log_name' THEN log_name
    WHEN 'event_id' THEN event_id::VARCHAR
    WHEN 'record_number' THEN record_number::VARCHAR
    WHEN 'level' THEN level
    ELSE event_data[substr(column_name, 6)]
END, '') AS cell
FROM numbered
JOIN kept ON true
