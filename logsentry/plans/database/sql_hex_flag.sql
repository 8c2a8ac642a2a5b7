SELECT event_key, has_hex FROM line_features
