SELECT event_key, has_sleep FROM legacy_line_features
