SELECT event_key, has_sleep FROM line_features
