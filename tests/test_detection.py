"""Tests for batch detection: reruns, time ranges, edge-case models and custom detectors."""

import pytest
from pyspark.sql.functions import col

from logsentry.functions.times import TimeRange
from logsentry.models.detector import Detector, db_detector, detector_from_rules
from logsentry.models.predictors import PythonPredictor
from logsentry.operators.statements import parse_statements
from logsentry.plans.detection import alerts, evasion
from logsentry.sources.alert_tables import read_alerts
from logsentry.sources.channels import DATABASE, SECURITY
from logsentry.sources.logs import LogStore
from logsentry.streaming.detection import stream_db_detection
from tests.support import logs
from tests.support.logs import timestamp_at
from tests.support.results import collect_by_key, collect_rows

# All attacks are synthetic test data.
SLEEP = "SELECT SLEEP(5)"
UNION = "SELECT NULL,NULL,NULL"
HARMLESS = "COMMIT"


def test_alert_lists_distinct_attacks_per_window(spark, make_store):
    statements = [
        (0, UNION),
        (1, HARMLESS),
        (2, SLEEP),
        (4.999999, UNION),
        (5, HARMLESS),
        (None, SLEEP),
    ]
    data_dir = make_store(
        filebeat_hits=[
            logs.make_sql_statement(f"k{s}", s, sql) for s, sql in statements
        ]
    )
    subject = "ALERT! DB has detected attacks."
    body = "DB has detected the following attacks: time_based union\n"
    expected = (
        "DB",
        timestamp_at(0),
        timestamp_at(5),
        "time_based union",
        3,
        subject,
        body,
    )
    assert collect_rows(alerts.db_attack_alerts(spark, data_dir)) == [expected]


def test_no_alert_for_client_seen_before_period(spark, make_store):
    hits = [
        logs.make_web_request(f"k{s}", s, payload={"sc-status": "404"})
        for s in (-9_000_000, 60)
    ]
    data_dir = make_store(winlogbeat_hits=hits)
    assert alerts.web_attack_alerts(
        spark, data_dir, period=TimeRange(timestamp_at(60))
    ).isEmpty()


def test_rerun_without_detections_clears_alerts_in_period(spark, make_store, output):
    hits = [logs.make_sql_statement(f"k{s}", s, SLEEP) for s in (0, 60)]
    alerts.db_attack_alerts(spark, make_store(filebeat_hits=hits), output.root)
    clean_model_dir = make_store(
        filebeat_hits=hits, **logs.make_model_tables({"DB": [("clean", {"bias": 1})]})
    )
    assert alerts.db_attack_alerts(
        spark, clean_model_dir, output.root, TimeRange(timestamp_at(60))
    ).isEmpty()
    assert collect_by_key(read_alerts(output), "window_start", "attacks") == {
        timestamp_at(0): "time_based"
    }


def test_upsert_adds_late_arriving_attacks(spark, make_store, tmp_path):
    def upsert(*hits):
        return collect_by_key(
            alerts.db_alert_upsert(spark, make_store(filebeat_hits=hits), str(tmp_path))
        )

    on_time = logs.make_sql_statement("a", 0, SLEEP, lag=10)
    late = logs.make_sql_statement("b", 0, SLEEP, lag=10.1)
    assert upsert(on_time, late) == {timestamp_at(0): ("time_based", 2, 1, "updated")}
    very_late = logs.make_sql_statement("c", 4, UNION, lag=9_000)
    for batch in ([very_late], [late], [on_time, late, very_late]):
        assert upsert(*batch) == {
            timestamp_at(0): ("time_based union", 3, 2, "updated")
        }


def test_late_attacks_are_upserted_into_streaming_alerts_table(
    spark, feed, output, make_store
):
    on_time = logs.make_sql_statement("a", 0, SLEEP)
    late = logs.make_sql_statement("b", 4, UNION, lag=9_000)
    feed.deliver(filebeat_hits=[on_time, on_time, late])
    assert collect_by_key(
        stream_db_detection(spark, feed.path, output.root), "n_events", "attacks"
    ) == {2: "time_based"}
    for data_dir in (make_store(filebeat_hits=[late]), feed.path):
        alerts.db_alert_upsert(spark, data_dir, output.root)
        assert collect_by_key(read_alerts(output), "n_events", "attacks") == {
            3: "time_based union"
        }


def test_scoring_supports_large_vocabulary(spark, make_store):
    terms = [f"t{i}" for i in range(1_000)]
    weights = {f"term_{term}": i for i, term in enumerate(terms)}
    data_dir = make_store(
        winlogbeat_hits=[logs.make_web_request("k", 0, query="t7=t999&t7&t1000")],
        uri_vocabulary=[{"term_no": i, "term": term} for i, term in enumerate(terms)],
        **logs.make_model_tables(
            {"IIS": [("clean", {"bias": 1_000}), ("odd", weights)]}
        ),
    )
    scored_df = alerts.score_web_requests(spark, data_dir)
    assert collect_by_key(scored_df, "prediction", "score") == {"odd": 1_006}


def test_custom_detectors_override_stored_model(spark, make_store):
    data_dir = make_store(
        filebeat_hits=[
            logs.make_sql_statement("d1", 61, HARMLESS),
            logs.make_sql_statement("d2", 62, SLEEP),
        ],
        winlogbeat_hits=[
            logs.make_windows_event("w1", 119, 1102),
            logs.make_windows_event("w2", 120, 4624),
        ],
    )
    detectors = [
        detector_from_rules(
            DATABASE, parse_statements, {"commit": col("command") == HARMLESS}
        ),
        Detector(
            SECURITY,
            predictor=lambda events: events.withColumn("class_id", col("event_id")),
            labels={4624: "clean"},
        ),
    ]
    alerts_df = alerts.hourly_rule_alerts(
        spark, data_dir, window_seconds=60, detectors=detectors
    )
    assert collect_by_key(
        alerts_df, "log_type", "window_start", "window_end", "attacks"
    ) == {
        "DB": (timestamp_at(60), timestamp_at(120), "commit"),
        "Security": (timestamp_at(60), timestamp_at(120), "unknown"),
    }


def test_python_predictor_supports_custom_model(spark, make_store):
    class StubModel:
        def predict(self, matrix):
            return (matrix.sum(axis=1) > 0).astype("int64")

    statements = (SLEEP, UNION, HARMLESS)
    store = LogStore(
        spark,
        make_store(
            filebeat_hits=[logs.make_sql_statement(sql, 0, sql) for sql in statements]
        ),
    )
    predictor = PythonPredictor(
        StubModel, {name: col(name) for name in ("has_sleep", "repeats")}
    )
    labelled_df = db_detector(predictor, {0: "clean", 1: "marked"}).label_all(store)
    expected = {SLEEP: "marked", UNION: "marked", HARMLESS: "clean"}
    assert collect_by_key(labelled_df, "event_key", "prediction") == expected


def test_detects_attacks_with_nested_or_malformed_url_encoding(spark, make_store):
    queries = {
        "twice": "1%2520UNION%",
        "binary": "%ff%3Cscript",
        "seen": "UNION%20",
        "ok": "a%20b",
    }
    queries |= {"thrice": "%252555NION", "deep": f"%{'25' * 500}55NION"}
    queries |= {"wide": "%u0055NION+%25u00e9", "plus": '1%2B1+%2555NION\\"%u12'}
    hits = [
        logs.make_web_request(key, 0, query=query) for key, query in queries.items()
    ]
    attacks_df = evasion.encoded_web_attacks(spark, make_store(winlogbeat_hits=hits))
    assert collect_by_key(attacks_df, "event_key", "decoded_query", "prediction") == {
        "twice": ("1 UNION%", "sqli"),
        "binary": ("�<script", "xss"),
        "thrice": ("UNION", "sqli"),
        "deep": ("UNION", "sqli"),
        "wide": ("UNION é", "sqli"),
        "plus": ('1+1 UNION\\"%u12', "sqli"),
    }


def test_multiline_attack_is_detected_only_in_reassembled_statement(spark, make_store):
    hits = [
        logs.make_sql_statement("spread", 0, "SELECT NULL,", byte_offset=0),
        logs.line("second", 0, "NULL,", byte_offset=1),
        logs.line("third", 0, "\tNULL", byte_offset=2),
        logs.make_sql_statement("single", 0, SLEEP, byte_offset=3),
        logs.make_sql_statement("caught", 0, "SELECT", byte_offset=4),
        logs.line("its end", 0, "SLEEP(5)", byte_offset=5),
        logs.make_sql_statement(
            "harmless", 0, "INSERT INTO notes VALUES('rain", byte_offset=6
        ),
        logs.line("its text", 0, "drops')", byte_offset=7),
    ]
    attacks_df = evasion.split_statement_attacks(
        spark, make_store(filebeat_hits=hits + hits[:2])
    )
    assert collect_by_key(
        attacks_df, "event_key", "n_lines", "prediction", "line_attacks"
    ) == {
        "spread": (3, "union", ""),
        "caught": (2, "time_based", "time_based"),
        "harmless": (2, "clean", "unknown"),
    }
