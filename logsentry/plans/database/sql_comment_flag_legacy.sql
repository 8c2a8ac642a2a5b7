SELECT event_key, has_comment FROM legacy_line_features
