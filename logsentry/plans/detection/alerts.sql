SELECT
    log_type, window_start, window_start + INTERVAL 5 SECOND AS window_end, attacks, n_events,
    'ALERT! ' || log_type || ' has detected attacks.' AS subject,
    log_type || ' has detected the following attacks: ' || attacks || chr(10) AS body
FROM attacks_per_window
