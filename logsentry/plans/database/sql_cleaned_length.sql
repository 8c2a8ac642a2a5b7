SELECT event_key, cleaned_length FROM line_features
