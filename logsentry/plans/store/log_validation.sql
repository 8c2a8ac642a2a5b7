WITH checked AS (
    SELECT shipper, event_key, contains(log_name, 'IIS-Logging') AS is_web, unnest([
        CASE WHEN ts IS NULL THEN 'bad_timestamp' END,
        CASE WHEN ends_with(source, 'general.log') AND message IS NULL THEN 'no_message' END,
        CASE WHEN is_web AND event_data IS NULL THEN 'no_payload' END,
        CASE WHEN ends_with(log_name, 'Security') AND NOT (
            regexp_full_match(event_data['ProcessId'], '-?|(0[xX])?[[:xdigit:]]{1,16}')
            AND regexp_full_match(event_data['SubjectLogonId'], '-?|(0[xX])?[[:xdigit:]]{1,16}')
        ) THEN 'bad_hex_id' END
    ]) AS problem
    FROM log_events
    UNION ALL
    SELECT 'winlogbeat', event_key, true, unnest([
        CASE WHEN user_agent_raw IS NULL THEN 'no_user_agent' END,
        CASE WHEN server_time IS NULL THEN 'bad_server_time' END,
        CASE WHEN event_data['cs-bytes'] IS NOT NULL AND request_bytes IS NULL
            OR event_data['sc-bytes'] IS NOT NULL AND response_bytes IS NULL THEN 'bad_bytes' END
    ])
    FROM parsed_requests
    WHERE event_data IS NOT NULL
)
SELECT shipper, event_key, problem, count(*) AS n_rows FROM checked WHERE problem IS NOT NULL GROUP BY ALL
