SELECT
    attack.event_key, attack.ts, attack.host, attack.prediction, request.event_key AS web_event_key,
    request.client_ip, epoch_us(attack.ts) - epoch_us(request.ts) AS delay_us
FROM scored_lines AS attack
LEFT JOIN (SELECT * FROM scored_requests WHERE prediction = 'sqli') AS request ON request.host = attack.host
    AND request.ts BETWEEN attack.ts - INTERVAL 5 SECOND AND attack.ts + INTERVAL 5 SECOND
WHERE attack.prediction <> 'clean'
QUALIFY row_number() OVER (PARTITION BY attack.event_key ORDER BY abs(delay_us), request.ts, request.event_key) = 1
