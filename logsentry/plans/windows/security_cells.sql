SELECT event_key, unnest(map_keys(event_data)) AS field, unnest(map_values(event_data)) AS raw_value
FROM security_events
