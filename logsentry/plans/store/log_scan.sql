SELECT page_id, hit_no, event_key, index_name, ts, host, log_name, event_id, source, message, n_payload_keys
FROM page_hits
