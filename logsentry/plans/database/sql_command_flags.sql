SELECT event_key, command, COLUMNS('^is_'), cleaned_query FROM line_features
