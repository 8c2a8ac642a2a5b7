WITH steps AS (
    SELECT *, decoded AS logon_id, row_number() OVER (
        ORDER BY ts, list_position([4624, 4688, 4634], event_id), event_key
    ) AS place
    FROM located_security_events
    JOIN hex_numbers ON raw_value = event_data[if(event_id = 4688, 'SubjectLogonId', 'TargetLogonId')]
    WHERE event_id IN (4624, 4688, 4634)
), edges AS (
    SELECT *, lead({'place': place, 'event_id': event_id, 'ts': ts}) OVER (
        PARTITION BY host, logon_id ORDER BY place
    ) AS ending
    FROM steps
    WHERE event_id <> 4688
)
SELECT
    event_key, host, logon_id, lower(event_data['TargetUserName']) AS account, ts AS logon_ts,
    CASE WHEN ending.event_id = 4634 THEN ending.ts END AS logoff_ts,
    (
        SELECT count(*) FROM steps
        WHERE steps.host = edges.host AND steps.logon_id = edges.logon_id AND steps.place > edges.place
            AND (edges.ending IS NULL OR steps.place < edges.ending.place)
    ) AS n_processes
FROM edges
WHERE event_id = 4624
