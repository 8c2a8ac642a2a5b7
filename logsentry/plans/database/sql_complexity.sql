SELECT event_key, complexity FROM line_features
