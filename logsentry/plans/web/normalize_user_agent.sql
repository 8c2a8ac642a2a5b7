SELECT event_key, user_agent FROM parsed_requests
