SELECT
    event_key, ts, indexed_at, host, source, byte_offset, message,
    CASE WHEN len(fields) = 3 AND regexp_full_match(
        fields[1], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)'
    ) THEN make_timestamp(epoch_us(TRY_CAST(fields[1] AS TIMESTAMPTZ))) END AS server_time,
    CASE WHEN len(fields) = 3 THEN fields[2] WHEN message IS NOT NULL THEN '' END AS entry_field,
    ltrim(ltrim(ltrim(entry_field, ' '), '0123456789'), ' ') AS entry_type,
    CASE WHEN len(fields) = 3 THEN fields[3] ELSE replace(message, chr(9), ' ') END AS query,
    regexp_extract(query, '[^[:space:]]+') AS command,
    CASE WHEN contains(query, 'WHERE') THEN substr(query, strpos(query, 'WHERE') + 6)
        WHEN query IS NOT NULL THEN '' END AS where_clause
FROM (SELECT *, string_split(message, chr(9)) AS fields FROM log_events WHERE ends_with(source, 'general.log'))
