SELECT event_key, cleaned_query FROM line_features
