SELECT event_key, has_comment FROM line_features
