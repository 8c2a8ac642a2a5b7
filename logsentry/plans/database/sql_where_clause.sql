SELECT event_key, where_clause FROM database_lines
