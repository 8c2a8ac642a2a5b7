"""Tests for the streaming service across micro-batches and restarts, using synthetic attacks."""

from threading import current_thread, main_thread

import pytest
from pyspark.sql.functions import unix_seconds

from logsentry.models.detector import rule_detectors
from logsentry.models.loading import MODEL_TABLES, save_revision
from logsentry.sources.alert_tables import read_alerts, status_table
from logsentry.sources.logs import LogStore
from logsentry.sources.tables import Table, VersionLog
from logsentry.streaming import detection, gaps, monitors, scoring, shadow, silence
from logsentry.streaming.runner import (
    CATCH_UP,
    StreamingJobContext,
    TriggerConfig,
    await_all,
)
from tests.support import logs
from tests.support.logs import timestamp_at
from tests.support.results import collect_by_key, collect_sorted_rows

SECONDS_PER_DAY = 86_400
NOT_FOUND_PAYLOAD = {"sc-status": "404"}


def make_attack_tables(days):
    offsets = [
        day * SECONDS_PER_DAY + second for day in days for second in (60, 70, 80)
    ]
    return {
        "winlogbeat_hits": [
            logs.make_web_request(f"w{s}", s, f"client {s}", "UNION") for s in offsets
        ],
        "filebeat_hits": [
            logs.make_sql_statement(f"d{s}", s, "UNION SLEEP(1)") for s in offsets
        ],
    }


@pytest.mark.parametrize(
    "job", [detection.stream_detection, monitors.stream_web_db_matches]
)
def test_rows_read_and_written_per_batch_do_not_grow_with_history(
    spark, feed, output, monkeypatch, job
):
    def measure_batch_row_counts(day):
        row_counts = []
        original_scan = Table._scan
        original_write = Table._write

        def record_row_count(df):
            # Micro-batches run in background threads; the main thread only reads the job's result.
            if current_thread() is not main_thread():
                row_counts.append(df.count())
            return df

        job(spark, feed.path, output.root)
        feed.deliver(**make_attack_tables([day + 0.01]))
        with monkeypatch.context() as patch:
            patch.setattr(
                Table, "_scan", lambda *args: record_row_count(original_scan(*args))
            )
            patch.setattr(
                Table,
                "_write",
                lambda table, df, base: original_write(
                    table, record_row_count(df), base
                ),
            )
            job(spark, feed.path, output.root)
        return sorted(row_counts)

    feed.deliver(**make_attack_tables([0]))
    baseline_counts = measure_batch_row_counts(0)
    feed.deliver(**make_attack_tables(range(1, 101)))
    assert measure_batch_row_counts(100) == baseline_counts and any(baseline_counts)


def test_state_is_updated_only_for_clients_in_batch(spark, feed, output, monkeypatch):
    queries = []
    original_start = StreamingJobContext.start
    monkeypatch.setattr(
        StreamingJobContext,
        "start",
        lambda *args: queries.append(original_start(*args)) or queries[0],
    )
    feed.deliver(**make_attack_tables(range(10)))
    feed.deliver(**make_attack_tables([10]))
    gaps.stream_request_gap(
        spark, feed.path, output.root, TriggerConfig(files_per_batch=1)
    )
    (state_metrics,) = queries[0].lastProgress.stateOperators
    assert (state_metrics.numRowsUpdated, state_metrics.numRowsTotal) == (3, 33)


def test_backlog_is_committed_in_multiple_batches(spark, feed, output):
    for day in range(3):
        feed.deliver(**make_attack_tables([day]))
    detection.stream_web_detection(
        spark, feed.path, output.root, TriggerConfig(bytes_per_batch=1)
    )
    assert (
        len(list(VersionLog(spark, status_table(output, "IIS").path).newest_first()))
        == 3
    )


def test_model_revision_saved_mid_stream_scores_next_batch(spark, feed, output):
    model_tables = {
        name: LogStore(spark, feed.path).table(name) for name in MODEL_TABLES
    }
    vocabulary_df = model_tables["uri_vocabulary"]
    models_dir = output.path("models")
    save_revision(
        spark, models_dir, **model_tables | {"uri_vocabulary": vocabulary_df.limit(0)}
    )
    feed.deliver(
        winlogbeat_hits=[
            logs.make_web_request("before", 0, query="UNION", payload=NOT_FOUND_PAYLOAD)
        ]
    )
    web_query, db_query = scoring.start_scoring(
        StreamingJobContext(spark, feed.path, output.root, TriggerConfig(0.1)),
        models_dir,
    )
    try:
        web_query.processAllAvailable()
        save_revision(spark, models_dir, uri_vocabulary=vocabulary_df)
        known_request = logs.make_web_request("known", 5, payload=NOT_FOUND_PAYLOAD)
        feed.deliver(
            winlogbeat_hits=[
                logs.make_web_request("after", 10, query="UNION"),
                known_request,
            ]
        )
        while scoring.read_scores(output).count() < 3:
            web_query.processAllAvailable()
    finally:
        web_query.stop()
        db_query.stop()
    assert collect_by_key(
        scoring.read_scores(output), "event_key", "revision", "prediction"
    ) == {
        "before": (0, "scan"),
        "known": (1, "clean"),
        "after": (1, "sqli"),
    }


def test_rule_detectors_run_as_streaming_queries(spark, feed, output):
    feed.deliver(**make_attack_tables([0]))
    context = StreamingJobContext(spark, feed.path, output.root, CATCH_UP)
    await_all(
        [detection.start_detection(context, detector) for detector in rule_detectors()]
    )
    alerts_df = read_alerts(output).select("log_type", "attacks").distinct()
    assert collect_by_key(alerts_df) == {"IIS": "sqli", "DB": "time_based"}


def test_legacy_detectors_reset_client_state_and_preserve_false_negatives(spark, feed):
    scanner_payload = {"csUser-Agent": "Scanner"}
    requests = [
        logs.make_web_request(f"w{s}", s, query="UNION", payload=scanner_payload)
        for s in (0, 1, 60)
    ]
    feed.deliver(
        winlogbeat_hits=requests,
        filebeat_hits=[logs.make_sql_statement("d", 0, "DO sleep(1)")],
    )
    status_df = detection.stream_detection(spark, feed.path, legacy=True)
    assert collect_sorted_rows(
        status_df.select("log_type", "window_start", "attacks", "n_events")
    ) == [
        ("DB", timestamp_at(0), "", 0),
        ("IIS", timestamp_at(0), "scan", 1),
        ("IIS", timestamp_at(60), "scan", 1),
    ]


def test_shadow_finding_is_retracted_when_earlier_request_in_window_arrives_late(
    spark, feed, output
):
    feed.deliver(
        winlogbeat_hits=[logs.make_web_request("second", 2, payload=NOT_FOUND_PAYLOAD)]
    )
    feed.deliver(winlogbeat_hits=[logs.make_web_request("first", 0, lag=10)])
    result_df = shadow.stream_shadow_detection(
        spark, feed.path, output.root, TriggerConfig(files_per_batch=1)
    )
    assert collect_sorted_rows(result_df) == [
        ("IIS", timestamp_at(0), "scan", "", "", 1, 0, 0, False)
    ]


def test_no_data_window_is_reported_after_its_deadline(spark, feed, output):
    def run_and_collect_reports():
        reports_df = silence.stream_no_data_reports(spark, feed.path, output.root)
        return collect_sorted_rows(
            reports_df.select("log_type", unix_seconds("window_start") % 60)
        )

    feed.deliver(
        winlogbeat_hits=[
            logs.make_web_request("w", 0),
            logs.make_windows_event("tick", 9, 4624),
        ]
    )
    assert run_and_collect_reports() == []
    feed.deliver(
        filebeat_hits=[logs.make_sql_statement("too late", 0, "COMMIT", lag=10.000001)]
    )
    assert run_and_collect_reports() == [("DB", 0)]
    feed.deliver(
        winlogbeat_hits=[
            logs.make_web_request("just", 5, lag=10),
            logs.make_windows_event("tock", 15, 4624),
        ]
    )
    assert run_and_collect_reports() == [("DB", 0), ("DB", 5)]
