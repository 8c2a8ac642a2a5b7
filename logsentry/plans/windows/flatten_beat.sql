SELECT event_key, beat.name AS beat_name, beat.hostname AS beat_hostname FROM security_events
