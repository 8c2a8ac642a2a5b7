SELECT event_key, method, unusual_method FROM request_features
