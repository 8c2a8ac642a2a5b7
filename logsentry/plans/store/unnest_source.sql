SELECT event_key, index_name, doc_type, log_name, event_id, process_id, record_number, level
FROM log_events
WHERE shipper = 'winlogbeat'
