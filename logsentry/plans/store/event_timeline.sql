SELECT
    row_number() OVER (ORDER BY ts NULLS LAST, event_key, shipper) AS row_no,
    shipper, event_key, ts, host, log_name, event_id, source, byte_offset
FROM log_events
