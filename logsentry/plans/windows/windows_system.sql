SELECT
    event_key, ts, index_name, doc_type, log_name, event_id, process_id,
    beat.name AS beat_name, beat.hostname AS beat_hostname, beat.version AS beat_version,
    event_data['param1'] AS data_param1, event_data['param2'] AS data_param2,
    event_data['ServiceName'] AS data_service_name, event_data['Start Type'] AS data_start_type,
    event_data['Query.Name'] AS data_query_dot_name,
    event_data['name'] AS data_name_lower, event_data['Name'] AS data_name_upper,
    coalesce(list_count(map_values(event_data)), 0)::INTEGER AS n_values
FROM log_events
WHERE ends_with(log_name, 'System')
