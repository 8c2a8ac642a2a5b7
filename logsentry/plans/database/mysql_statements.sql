SELECT event_key, ts, source, message, server_time, entry_type, query, command, where_clause
FROM database_lines
