SELECT event_key, client_ip, server_time, request_gap FROM request_features
