SELECT
    server_no, row_number() OVER (ORDER BY ts NULLS LAST, event_key, server_no) AS shipped_no,
    shipped_no - server_no AS displacement, event_key, server_time, ts
FROM (SELECT *, row_number() OVER (ORDER BY server_time NULLS LAST, event_key) AS server_no FROM parsed_requests)
