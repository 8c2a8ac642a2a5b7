SELECT event_key, entry_type FROM legacy_line_features
