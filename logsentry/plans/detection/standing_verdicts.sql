SELECT log_type, event_key, label
FROM verdicts
QUALIFY row_number() OVER (PARTITION BY log_type, event_key ORDER BY decided_at DESC, verdict_id DESC) = 1
    AND label IS NOT NULL
