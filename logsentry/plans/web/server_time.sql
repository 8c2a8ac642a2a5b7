SELECT event_key, server_time FROM parsed_requests
