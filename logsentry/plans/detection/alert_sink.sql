SELECT * FROM alerts
