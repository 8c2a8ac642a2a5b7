SELECT event_key, repeats FROM line_features
