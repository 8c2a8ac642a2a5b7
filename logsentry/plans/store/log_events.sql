-- The hits of both shippers as flat events. All times are UTC.
SELECT
    shipper, _id AS event_key, _index AS index_name, _type AS doc_type,
    make_timestamp(epoch_us(indexed_at)) AS indexed_at, "@timestamp" AS time_text,
    CASE WHEN regexp_full_match(
        "@timestamp", '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)'
    ) THEN make_timestamp(epoch_us(TRY_CAST("@timestamp" AS TIMESTAMPTZ))) END AS ts,
    beat.hostname AS host, beat, log_name, event_id, process_id, record_number, level, event_data,
    source, byte_offset, message
FROM (
    SELECT 'winlogbeat' AS shipper, _id, _index, _type, indexed_at, _source.* FROM winlogbeat_hits
    UNION ALL BY NAME
    SELECT 'filebeat' AS shipper, _id, _index, _type, indexed_at, _source.* FROM filebeat_hits
)
