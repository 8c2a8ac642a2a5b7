SELECT * FROM alerts WHERE log_type = 'DB'
