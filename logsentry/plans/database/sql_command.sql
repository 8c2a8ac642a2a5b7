SELECT event_key, command FROM database_lines
