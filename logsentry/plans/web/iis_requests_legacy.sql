SELECT * REPLACE (request_gap % 86400 AS request_gap) FROM iis_requests
