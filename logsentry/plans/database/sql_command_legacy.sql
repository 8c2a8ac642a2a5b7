SELECT event_key, command FROM legacy_line_features
