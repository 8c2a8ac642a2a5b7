SELECT event_key, ts, regexp_replace(
    split_part(coalesce(event_data['CustomFields'], ''), 'referer', 2), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'
) AS referer
FROM parsed_requests
