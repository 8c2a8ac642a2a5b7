SELECT *, coalesce(
    lag(range_end) OVER (PARTITION BY run_id, log_type ORDER BY local_time, poll_id), range_end - INTERVAL 5 SECOND
) AS range_start
FROM (
    SELECT *, local_time + INTERVAL 4 HOUR AS woke_at, date_trunc('second', woke_at - INTERVAL 5 SECOND) AS range_end
    FROM poll_log
)
