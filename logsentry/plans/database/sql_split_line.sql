SELECT event_key, server_time, entry_field, query FROM database_lines
