SELECT * FROM live_alerts WHERE log_type = 'DB'
