SELECT event_key, ts, event_id, field, coalesce(nullif(event_data[field], '-'), '') AS cell
FROM security_events
JOIN (
    SELECT field FROM null_profile WHERE missing_share < 0.9
    UNION
    SELECT unnest(['Service', 'ProcessName', 'PrivilegeList', 'HandleId'])
) ON true
