"""Input table schemas. Streaming reads require them, and batch reads skip schema inference."""

WINLOGBEAT = "winlogbeat"
FILEBEAT = "filebeat"
SHIPPERS = (WINLOGBEAT, FILEBEAT)

_WINLOGBEAT_FIELDS = (
    "log_name: string, event_id: bigint, process_id: bigint, record_number: bigint, "
    "level: string, event_data: map<string, string>"
)
_FILEBEAT_FIELDS = "source: string, byte_offset: bigint, message: string"
_BEAT_FIELD = "beat: struct<name: string, hostname: string, version: string>"


def _build_hit_schema(*fields: str) -> str:
    source_fields = ", ".join(["`@timestamp`: string", *fields, _BEAT_FIELD])
    return f"_id string, _index string, _type string, _source struct<{source_fields}>"


# Schema of a hit in a search response, which may come from either shipper.
SEARCH_HIT_SCHEMA = _build_hit_schema(_WINLOGBEAT_FIELDS, _FILEBEAT_FIELDS)

TABLE_SCHEMAS = {
    "winlogbeat_hits": f"{_build_hit_schema(_WINLOGBEAT_FIELDS)}, indexed_at timestamp",
    "filebeat_hits": f"{_build_hit_schema(_FILEBEAT_FIELDS)}, indexed_at timestamp",
    "search_pages": (
        "page_id bigint, scan_id bigint, page_no int, fetched_at timestamp, body string"
    ),
    "verdicts": (
        "verdict_id bigint, event_key string, log_type string, label string, decided_at timestamp"
    ),
    "poll_log": "poll_id bigint, run_id bigint, log_type string, local_time timestamp_ntz",
    "agent_allowlist": "user_agent string",
    "uri_vocabulary": "term_no bigint, term string",
    "model_weights": "class_id bigint, log_type string, feature string, weight int",
    "class_labels": "class_id bigint, log_type string, label string",
}
