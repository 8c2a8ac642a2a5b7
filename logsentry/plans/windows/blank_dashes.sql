SELECT event_key, field, coalesce(nullif(raw_value, '-'), '') AS cell FROM security_cells
