SELECT * FROM log_events WHERE ends_with(log_name, 'Security')
