WITH RECURSIVE starts AS (
    SELECT
        event_key, host, own.decoded AS own_id, above.decoded AS parent_id,
        event_data['NewProcessName'] AS program, row_number() OVER (ORDER BY ts, event_key) AS place
    FROM located_security_events
    LEFT JOIN hex_numbers AS own ON own.raw_value = event_data['NewProcessId']
    LEFT JOIN hex_numbers AS above ON above.raw_value = event_data['ProcessId']
    WHERE event_id = 4688
), children AS (
    SELECT child.event_key, child.host, child.program, arg_max(parent.event_key, parent.place) AS parent_key
    FROM starts AS child
    LEFT JOIN starts AS parent
        ON parent.host = child.host AND parent.own_id = child.parent_id AND parent.place < child.place
    GROUP BY ALL
), tree AS (
    SELECT event_key, host, parent_key, event_key AS root_key, 0 AS depth, program AS root_program
    FROM children
    WHERE parent_key IS NULL
    UNION ALL
    SELECT children.event_key, children.host, children.parent_key, root_key, depth + 1, root_program
    FROM children
    JOIN tree ON tree.event_key = children.parent_key
)
SELECT * FROM tree
