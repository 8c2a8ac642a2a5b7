SELECT event_key, user_agent, unknown_agent FROM request_features
