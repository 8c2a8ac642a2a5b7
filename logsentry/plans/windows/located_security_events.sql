SELECT DISTINCT ON (event_key) * FROM security_events WHERE host IS NOT NULL AND ts IS NOT NULL
