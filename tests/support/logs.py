"""Row factories for the input tables. All hosts, addresses, accounts and attacks are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START_TIME = datetime(2024, 6, 5, tzinfo=UTC)
IIS_CHANNEL = "Microsoft-IIS-Logging/Logs"
GENERAL_LOG_PATH = r"C:\db\general.log"
BROWSER_USER_AGENT = "Demo/1.0 (X)"

_TEXT = pa.string()
_LONG = pa.int64()
_INSTANT = pa.timestamp("us", "UTC")


def _make_hit_schema(**fields):
    beat = pa.struct({"name": _TEXT, "hostname": _TEXT, "version": _TEXT})
    source = pa.struct({"@timestamp": _TEXT, **fields, "beat": beat})
    metadata_fields = {"_id": _TEXT, "_index": _TEXT, "_type": _TEXT}
    return {**metadata_fields, "_source": source, "indexed_at": _INSTANT}


SCHEMAS = {
    "winlogbeat_hits": _make_hit_schema(
        log_name=_TEXT,
        event_id=_LONG,
        process_id=_LONG,
        record_number=_LONG,
        level=_TEXT,
        event_data=pa.map_(_TEXT, _TEXT),
    ),
    "filebeat_hits": _make_hit_schema(source=_TEXT, byte_offset=_LONG, message=_TEXT),
    "search_pages": dict(
        page_id=_LONG,
        scan_id=_LONG,
        page_no=pa.int32(),
        fetched_at=_INSTANT,
        body=_TEXT,
    ),
    "verdicts": dict(
        verdict_id=_LONG,
        event_key=_TEXT,
        log_type=_TEXT,
        label=_TEXT,
        decided_at=_INSTANT,
    ),
    "poll_log": dict(
        poll_id=_LONG, run_id=_LONG, log_type=_TEXT, local_time=pa.timestamp("us")
    ),
    "agent_allowlist": dict(user_agent=_TEXT),
    "uri_vocabulary": dict(term_no=_LONG, term=_TEXT),
    "model_weights": dict(
        class_id=_LONG, log_type=_TEXT, feature=_TEXT, weight=pa.int32()
    ),
    "class_labels": dict(class_id=_LONG, log_type=_TEXT, label=_TEXT),
}


def timestamp_at(seconds):
    """Return the timestamp `seconds` after START_TIME."""
    return START_TIME + timedelta(seconds=seconds)


def make_hit(shipper, key, seconds, host="a", lag=1.0, **source):
    """Build a hit logged `seconds` after START_TIME; None gives a null `@timestamp`."""
    iso_timestamp = None if seconds is None else timestamp_at(seconds).isoformat()
    beat = {"name": host, "hostname": host, "version": "6.2.4"}
    return {
        "_id": key,
        "_index": f"{shipper}-6.2.4-{timestamp_at(seconds or 0):%Y.%m.%d}",
        "_type": "doc",
        "_source": {"@timestamp": iso_timestamp, "beat": beat, **source},
        "indexed_at": timestamp_at((seconds or 0) + lag),
    }


def make_windows_event(
    key, seconds, event_id, payload=None, log_name="Security", **kwargs
):
    """Build a Winlogbeat hit for a Windows event."""
    fields = {"log_name": log_name, "event_id": event_id, "event_data": payload}
    return make_hit("winlogbeat", key, seconds, **fields, **kwargs)


def make_web_request(
    key, seconds, client="192.0.2.1", query="-", payload=None, **kwargs
):
    """Build an IIS request hit whose server time is its event time truncated to the second."""
    server_time = timestamp_at(seconds or 0)
    fields = {
        "date": f"{server_time:%Y-%m-%d}",
        "time": f"{server_time:%H:%M:%S}",
        "c-ip": client,
        "cs-method": "GET",
        "cs-uri-query": query,
        "cs-uri-stem": "/",
        "csUser-Agent": BROWSER_USER_AGENT.replace(" ", "+"),
        "s-port": "443",
        "sc-status": "200",
    }
    return make_windows_event(
        key, seconds, 6200, {**fields, **(payload or {})}, IIS_CHANNEL, **kwargs
    )


def line(key, seconds, message, source=GENERAL_LOG_PATH, **kwargs):
    """Build a Filebeat hit for one line of a database log file."""
    return make_hit("filebeat", key, seconds, source=source, message=message, **kwargs)


def make_sql_statement(key, seconds, sql, **kwargs):
    """Build a Filebeat hit for a general log line containing a complete query."""
    return line(
        key,
        seconds,
        f"{timestamp_at(seconds or 0).isoformat()}\t    7 Query\t{sql}",
        **kwargs,
    )


def make_search_response(hits, total=None, **json_kwargs):
    """Serialize hits as the JSON body of a search response."""
    response_hits = [
        {name: value for name, value in row.items() if name != "indexed_at"}
        for row in hits
    ]
    result = {"total": len(hits) if total is None else total, "hits": response_hits}
    return json.dumps({"took": 3, "hits": result}, **json_kwargs)


def make_search_page(page_id, body, scan_id=1, seconds=None):
    """Build a `search_pages` row, by default fetched `page_id` seconds after START_TIME."""
    fetched_at = timestamp_at(page_id if seconds is None else seconds)
    return dict(
        page_id=page_id, scan_id=scan_id, page_no=0, fetched_at=fetched_at, body=body
    )


def make_verdict(verdict_id, key, log_type, label, seconds=0):
    """Build a `verdicts` row holding an analyst's label for an event."""
    fields = dict(event_key=key, log_type=log_type, label=label)
    return dict(verdict_id=verdict_id, decided_at=timestamp_at(seconds), **fields)


def make_model_tables(models):
    """Build `model_weights` and `class_labels` from `{log_type: [(label or None, weights), ...]}`."""
    weights, labels = [], []
    for log_type, classes in models.items():
        for class_id, (label, feature_weights) in enumerate(classes):
            key = {"class_id": class_id, "log_type": log_type}
            weights += [
                {**key, "feature": name, "weight": w}
                for name, w in feature_weights.items()
            ]
            labels += [{**key, "label": label}] if label else []
    return {"model_weights": weights, "class_labels": labels}


_TERMS = ["UNION", "union", "script", "passwd", "GET", "café", "UNION"]
MODEL_TABLES = {
    "agent_allowlist": [
        {"user_agent": agent}
        for agent in (
            BROWSER_USER_AGENT,
            BROWSER_USER_AGENT,
            "",
            " \u00a0",
            "Padded ",
            "A+B",
        )
    ],
    "uri_vocabulary": [
        {"term_no": 9 - i, "term": term} for i, term in enumerate(_TERMS)
    ],
    **make_model_tables(
        {
            "DB": [
                ("clean", {"bias": 100, "is_update": 900, "nonsense": 900}),
                ("time_based", {"has_sleep": 300}),
                ("union", {"repeats": 50, "complexity": 10}),
                ("tied", {"has_sleep": 300, "has_hex": 110, "has_comment": -5}),
                (None, {"is_drop": 150, "cleaned_length": 1}),
            ],
            "IIS": [
                (
                    "clean",
                    {
                        "bias": 1000,
                        "term_GET": 1,
                        "port_443": 5,
                        "unusual_method": 9000,
                    },
                ),
                ("sqli", {"term_UNION": 3000, "term_union": 2000, "term_id": 9000}),
                ("xss", {"term_script": 3000, "status_403": 9000}),
                ("scan", {"request_gap": -1, "status_404": 600, "unknown_agent": 450}),
                (None, {"term_passwd": 2000, "port_80": 500, "request_bytes": 1}),
            ],
        }
    ),
}


def write_table(path, table_name, rows):
    """Write rows to a Parquet file using the schema of the given input table."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name])), path
    )


def write_input_tables(folder, **tables):
    """Write all input tables to `folder`; omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(Path(folder) / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)
