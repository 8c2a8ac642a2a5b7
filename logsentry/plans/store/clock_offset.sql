SELECT
    event_key, host, server_time AS local_time, server_time AS log_time,
    date_diff('second', server_time, ts) AS offset_seconds
FROM parsed_requests
