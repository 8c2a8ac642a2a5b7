SELECT
    page_id, fetched_at, (place - 1)::INTEGER AS hit_no,
    hit ->> '$._id' AS event_key, hit ->> '$._index' AS index_name,
    split_part(index_name, '-', 1) AS shipper,
    hit ->> '$._source."@timestamp"' AS time_text,
    CASE WHEN regexp_full_match(
        time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)'
    ) THEN make_timestamp(epoch_us(TRY_CAST(time_text AS TIMESTAMPTZ))) END AS ts,
    hit ->> '$._source.beat.hostname' AS host, hit ->> '$._source.log_name' AS log_name,
    TRY_CAST(hit ->> '$._source.event_id' AS BIGINT) AS event_id,
    hit ->> '$._source.source' AS source, hit ->> '$._source.message' AS message,
    coalesce(len(json_keys(hit, '$._source.event_data')), 0)::INTEGER AS n_payload_keys
FROM (
    SELECT page_id, fetched_at, unnest(hits) AS hit, generate_subscripts(hits, 1) AS place
    FROM checked_pages
)
WHERE (hit ->> '$._type') = 'doc' AND regexp_matches(index_name, '^(winlogbeat|filebeat)-')
