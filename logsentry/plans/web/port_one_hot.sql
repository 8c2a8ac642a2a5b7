SELECT event_key, server_port, array_to_string([if(port = server_port, '1', '0') FOR port IN ports], '') AS port_flags
FROM parsed_requests
JOIN flag_items ON true
