SELECT DISTINCT ON (event_key) * FROM parsed_requests
