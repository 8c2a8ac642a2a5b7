SELECT event_key, entry_type FROM database_lines
