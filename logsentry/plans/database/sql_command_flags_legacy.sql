SELECT event_key, command, COLUMNS('^is_') FROM legacy_line_features
