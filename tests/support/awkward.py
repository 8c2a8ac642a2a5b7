"""A small, dense synthetic log dataset with edge cases and deliberately malformed values.

Hosts, clients and timestamps have low cardinality, so ties are common. Timestamps fall on and just
around every window, gap and cutoff boundary used by the jobs, and any field may be malformed.
"""

import json
from datetime import timedelta, timezone
from functools import cache
from random import Random

from tests.support import logs

_SECONDS_PER_DAY = 86_400
_BASE_TIMES = (
    -_SECONDS_PER_DAY // 2,
    2 * _SECONDS_PER_DAY - 300,
    3 * _SECONDS_PER_DAY - 600,
    3 * _SECONDS_PER_DAY,
    3 * _SECONDS_PER_DAY + 3_600,
    4 * _SECONDS_PER_DAY,
)
_OFFSETS = (
    0,
    0,
    1,
    4,
    5,
    10,
    20,
    30,
    40,
    50,
    59,
    60,
    61,
    295,
    299,
    300,
    600,
    601,
    1_501,
    3_301,
)
_FRACTIONS = (0, 0, 0, 0.000001, -0.000001, 0.5)
_LAGS = (0, 1, 1, 1, 2, 5, 5.000001, 10, 10.000001, -3, 600, 3_600, 3_601)
_INVALID_TIMESTAMPS = (
    None,
    "",
    "soon",
    "2024-06-31T00:00:00Z",
    "2024-06-05T24:00:00Z",
    "2024-06-05T00:00:60Z",
    "2024-06-05T00:00:00",
    "2024-06-05 00:00:00Z",
    "2024-06-05T00:00:00.1234567Z",
    "2024-06-05T00:00:00Z\n",
)
_HOSTS = ("a", "a", "a", "a", "b", "B", "c", "d", "", None)
_HEX_IDS = (
    "0x1",
    "0X01",
    "1",
    "0x2",
    "0xA",
    "a",
    "0xffffffffffffffff",
    "0x" + "1" * 17,
    "zz",
)
_MISSING_VALUES = ("", "-", None)

_QUERIES = (
    "id=1+UNION+SELECT+NULL",
    "id=1%20UNION+SLEEP(5)",
    "id=1+union",
    "q=<script>",
    "file=../etc/passwd",
    "q=café+UNION_x",
    "q=𝒜UNION",
    "id=7",
    "q=%253Cscript%253E%",
    "q=caf%C3%A9",
    *_MISSING_VALUES,
)
_STATEMENTS = (
    "SELECT a FROM t WHERE x=1",
    "SELECT SLEEP(5)-- x",
    "select pg_sleep(5) /* x */",
    "SELECT 1 UNION SELECT NULL,NULL,NULL",
    "INSERT INTO t VALUES(0x41, 'it''s', 1.5, 'open)",
    "DELETE FROM t WHERE(x=1)",
    "UPDATE t SET a=1 WHERE",
    " DROP\x0bTABLE t",
    "COMMIT",
    "FROMERGE 𝒜1a éa1 a a b a a 𝒜",
    "𝒜x x 😀",
    "reports@localhost on store",
    "SELECT\t1",
    "SELECT 1\nFROM  T WHERE\n😀",
    "",
)
_REQUEST_FIELDS = {
    "c-ip": ("192.0.2.1",) * 6 + ("192.0.2.2", "192.0.2.10", "2001:db8::1", "", None),
    "cs-uri-query": _QUERIES,
    "cs-uri-stem": ("/", "/a", "/A", "/b", "/c", "/é", "/𝒜", "/\uffee", None),
    "cs-method": ("GET", "GET", "POST", "get", "HEAD", "404", None),
    "sc-status": ("200", "200", "404", "404.2", "500", "403", "-", None),
    "s-port": ("443", "80", "8080", "", None),
    "cs-bytes": ("12", "007", "5000000000", "-5", "1 ", "9" * 19, "٣", None),
    "sc-bytes": ("0", "900", "many", None),
    "csCookie": ("sid=1", "sid=2", "SID=2", *_MISSING_VALUES * 30),
    "csUser-Agent": (
        "Demo/1.0+(X)",
        "\tDemo/1.0+(X)\u3000",
        "Padded+",
        "A+B",
        " ",
        None,
    ),
    "CustomFields": ("referer\u00a0x y\t", "a referer b referer c", "Referer x", None),
}
_SECURITY_FIELDS = {
    "TargetUserName": ("ann", "ann", "ANN", "Ann", "bo", "ÉVA", *_MISSING_VALUES),
    "SubjectUserName": ("ann", "BO", *_MISSING_VALUES),
    "IpAddress": ("192.0.2.7", "192.0.2.7", "192.0.2.8", *_MISSING_VALUES),
    "WorkstationName": ("A", "B", "C", "E", "-", None),
    "LogonType": ("2", "3", "10", None),
    "PrivilegeList": ("SeA\r\n\tSeB SeA", " seA - ", *_MISSING_VALUES),
    "NewProcessName": ("cmd.exe", "sh", None),
    "HandleId": ("0x10", "0XFF", "0x0", *_MISSING_VALUES),
    **dict.fromkeys(
        ("ProcessId", "NewProcessId", "TargetLogonId", "SubjectLogonId"),
        _HEX_IDS + _MISSING_VALUES,
    ),
}
_OTHER_KEYS = (
    "name",
    "Name",
    "Query.Name",
    "QueryName",
    "Start Type",
    "a`b",
    "ключ",
    "param1",
)
_OTHER_CHANNELS = (
    "System",
    "X/FileSystem",
    "Application",
    "security",
    "System Health",
    None,
)


@cache
def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    random = Random(seed)
    windows_hits = _add_duplicates(
        random, [_generate_windows_hit(random, index) for index in range(3_000)]
    )
    filebeat_hits = _add_duplicates(
        random, [_generate_filebeat_hit(random, index) for index in range(1_200)]
    )
    return {
        **logs.MODEL_TABLES,
        "winlogbeat_hits": windows_hits,
        "filebeat_hits": filebeat_hits,
        "search_pages": _generate_pages(random, windows_hits[:40] + filebeat_hits[:40]),
        "verdicts": _generate_verdicts(random, windows_hits + filebeat_hits),
        "poll_log": _generate_polls(random),
    }


def _generate_hit(random, shipper, index, **source):
    seconds = (
        random.choice(_BASE_TIMES) + random.choice(_OFFSETS) + random.choice(_FRACTIONS)
    )
    key = random.choice(("k", "K", "𝒜", "\uffee")) + str(index)
    row = logs.make_hit(
        shipper, key, seconds, random.choice(_HOSTS), random.choice(_LAGS), **source
    )
    zone = timezone(timedelta(minutes=random.choice((0, 0, -240, 330, 840))))
    iso_timestamp = (
        logs.timestamp_at(seconds).astimezone(zone).isoformat().replace("+00:00", "Z")
    )
    row["_source"]["@timestamp"] = (
        random.choice(_INVALID_TIMESTAMPS) if random.random() < 0.05 else iso_timestamp
    )
    if random.random() < 0.02:
        row["_source"]["beat"] = None
    return row, logs.timestamp_at(seconds)


def _generate_windows_hit(random, index):
    row, event_time = _generate_hit(
        random,
        "winlogbeat",
        index,
        process_id=random.choice((4, None)),
        record_number=random.choice(
            (None, 2**20 + random.randrange(-40, 40), 2**33 + index)
        ),
        level=random.choice(("Error", "Critical", "error", "Information", None)),
    )
    channel_sample = random.random()
    if channel_sample < 0.4:
        server_time = event_time - timedelta(seconds=random.choice((0, 0, 0, 2, 400)))
        times = [f"{server_time:%H:%M:%S}"] * 30 + [
            "24:00:00",
            "1:02:03",
            "01:02:03.5",
            None,
        ]
        dates = [f"{server_time:%Y-%m-%d}"] * 30 + ["2024-02-30", None]
        channel, event_id = logs.IIS_CHANNEL, 6200
        choices = {**_REQUEST_FIELDS, "date": dates, "time": times}
    elif channel_sample < 0.8:
        channel = random.choice(("Security", "Security", "X/Security"))
        event_id = random.choice(
            (4624, 4624, 4625, 4625, 4625, 4634, 4672, 4688, 4688, None)
        )
        choices = _SECURITY_FIELDS | (
            {"Rare": ("x", None)} if random.random() < 0.1 else {}
        )
    else:
        channel = random.choice(_OTHER_CHANNELS)
        event_id = random.choice((1, 2, 3, None))
        choices = dict.fromkeys(_OTHER_KEYS, ("v", " w ", *_MISSING_VALUES))
    payload = {key: random.choice(values) for key, values in choices.items()}
    payload = {key: value for key, value in payload.items() if random.random() < 0.97}
    payload = random.choice([payload] * 40 + [{}, None])
    row["_source"].update(log_name=channel, event_id=event_id, event_data=payload)
    return row


def _generate_filebeat_hit(random, index):
    statement = random.choice(_STATEMENTS)
    id_and_command = random.choice(("   1 ", "   1 ", "2 ", "0002 ", "", "3"))
    id_and_command += random.choice(
        ("Query", "Query", "Query", "Execute", "Connect", "Quit", "Init DB", "")
    )
    log_line = f"{random.choice(('2024-06-05T01:02:03.000004Z', 'noon', ''))}\t{id_and_command}\t{statement}"
    return _generate_hit(
        random,
        "filebeat",
        index,
        source=random.choice(
            [logs.GENERAL_LOG_PATH] * 8 + ["/general.log", "GENERAL.LOG", None]
        ),
        byte_offset=random.choice([None] + [random.randrange(300) * 2**20] * 20),
        message=random.choice([log_line] * 8 + [statement, None]),
    )[0]


def _add_duplicates(random, rows):
    rows = rows + random.sample(rows, len(rows) // 10) + random.sample(rows, 10) * 4
    random.shuffle(rows)
    return rows


def _generate_pages(random, stored_hits):
    def sample_exported_hit():
        row = dict(random.choice(stored_hits))
        overrides = (
            {"_id": f"lost{random.randrange(9)}"},
            {"_id": None},
            {"_type": "note"},
        )
        overrides += (
            {"_index": row["_index"] + "-reindexed"},
            {"_index": "Filebeat-1"},
            {},
            {},
        )
        return row | random.choice(overrides)

    valid_body = logs.make_search_response([sample_exported_hit()])
    batches = [
        [sample_exported_hit() for _ in range(random.randrange(8))] for _ in range(60)
    ]
    bodies = [
        logs.make_search_response(batch, indent=random.choice((1, None)))
        for batch in batches
    ]
    bodies += [
        None,
        "",
        "[]",
        "null",
        "<html></html>",
        valid_body[:-1],
        valid_body + "}",
        valid_body + valid_body,
    ]
    bodies += [
        f"[{valid_body}]",
        f" {valid_body}\n",
        valid_body.replace('"', "'"),
        valid_body + ',"x":1',
    ]
    bodies += [
        json.dumps({"hits": result})
        for result in (
            None,
            [],
            {"total": 1},
            {"total": 1, "hits": {}},
            {"total": "2", "hits": [None, 7]},
            {"total": 2.5, "hits": []},
            {
                "total": {"value": 1},
                "hits": [{"_id": "x", "_index": "filebeat-1", "_type": "doc"}],
            },
        )
    ]
    random.shuffle(bodies)
    return [
        logs.make_search_page(
            page_id, body, scan_id=page_id // 2, seconds=5 * random.randrange(20)
        )
        for page_id, body in enumerate(bodies)
    ]


def _generate_verdicts(random, hits):
    labels = ("clean", "clean", "Clean", "sqli", "union", "time_based", None)
    return [
        logs.make_verdict(
            verdict_id,
            random.choice(hits)["_id"],
            random.choice(("IIS", "DB", "DB", "mail")),
            random.choice(labels),
            seconds=random.randrange(2),
        )
        for verdict_id in range(6_000)
    ]


def _generate_polls(random):
    def sample_local_time():
        seconds = (
            random.choice(_BASE_TIMES)
            + random.choice(_OFFSETS)
            + random.choice((0, 5, 5.5))
        )
        return logs.timestamp_at(seconds - 4 * 3_600).replace(tzinfo=None)

    return [
        {
            "poll_id": poll_id,
            "run_id": random.choice((1, 2, poll_id)),
            "log_type": random.choice(("IIS", "IIS", "DB", "DB", "mail")),
            "local_time": sample_local_time(),
        }
        for poll_id in range(60)
    ]
