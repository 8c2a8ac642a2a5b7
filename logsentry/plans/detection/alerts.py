"""Batch detection jobs that turn raw hits into labelled events, alerts and incidents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from logsentry.functions.numbers import sum_if
from logsentry.functions.times import ALL_TIME, HOUR, TimeRange
from logsentry.models.detector import (
    Detector,
    label_logs,
    rule_detectors,
    load_stored_detectors,
)
from logsentry.models.loading import load_detector
from logsentry.operators import alerts
from logsentry.operators.correlation import trace_injections
from logsentry.sources.alert_tables import alert_table, status_table
from logsentry.sources.channels import DATABASE, WEB, Channel
from logsentry.sources.logs import LogStore
from logsentry.sources.scratch import stage
from logsentry.sources.tables import Output, Table

_LIVE_COUNTS_SCHEMA = (
    "log_type string, window_start timestamp, labels array<string>, n_events bigint"
)


def score_sql_statements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: TimeRange = ALL_TIME,
) -> DataFrame:
    """Score each database log line with the stored model and write its class, score and label."""
    return _write_scores(
        LogStore(spark, data_dir), Output(spark, output_dir), DATABASE, period
    )


def score_web_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: TimeRange = ALL_TIME,
) -> DataFrame:
    """Score each web request with the stored model and write its class, score and label."""
    return _write_scores(
        LogStore(spark, data_dir), Output(spark, output_dir), WEB, period
    )


def db_attack_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: TimeRange = ALL_TIME,
    model_dir: str | None = None,
    legacy: bool = False,
) -> DataFrame:
    """Detect SQL injection and write one alert per 5-second window that contains an attack.

    `period` is expanded to window boundaries, so reruns and adjacent periods are consistent.
    """
    windows = period.whole_windows(alerts.WINDOW_SECONDS)
    lines = LogStore(spark, data_dir).channel(DATABASE, windows)
    labelled = load_detector(spark, data_dir, DATABASE, model_dir, legacy).label(lines)
    return write_alerts(
        labelled, alert_table(Output(spark, output_dir), DATABASE.name), windows
    )


def web_attack_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: TimeRange = ALL_TIME,
    model_dir: str | None = None,
    legacy: bool = False,
) -> DataFrame:
    """Detect web attacks and write one alert per 5-second window that contains an attack.

    `period` is expanded to window boundaries and request gaps are computed over the full log, so
    reruns and adjacent periods are consistent. Features are built only for the period.
    """
    windows = period.whole_windows(alerts.WINDOW_SECONDS)
    detector = load_detector(spark, data_dir, WEB, model_dir, legacy)
    labelled = detector.label_all(LogStore(spark, data_dir), windows)
    return write_alerts(
        labelled, alert_table(Output(spark, output_dir), WEB.name), windows
    )


def write_alerts(
    labelled: DataFrame, table: Table, windows: TimeRange = ALL_TIME
) -> DataFrame:
    """Overwrite a window-aligned time range with alerts built from `labelled`, and return them."""
    written_alerts = table.replace_range(alerts.build_window_alerts(labelled), windows)
    return written_alerts.select(*alerts.ALERT_COLUMNS)


def db_alert_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write alerts for on-time database log lines, then upsert those for late-arriving lines.

    Batches accumulate, and replaying one is idempotent. Given the live service's `output_dir`,
    this backfills its alerts table with the attacks that arrived too late for it.
    """
    labelled = load_detector(spark, data_dir, DATABASE).label_all(
        LogStore(spark, data_dir)
    )
    attacks = stage(
        alerts.assign_windows(alerts.drop_benign(labelled))
        .groupBy(
            *alerts.WINDOW_KEY,
            "event_key",
            "prediction",
            alerts.is_late().alias("is_late"),
        )
        .agg(count("*").alias("n_copies"))
    )
    output = Output(spark, output_dir)
    for batch in (attacks.filter("not is_late"), attacks.filter("is_late")):
        upsert_attacks(output, DATABASE.name, batch)

    status = status_table(output, DATABASE.name).read(if_missing=_LIVE_COUNTS_SCHEMA)
    totals = _aggregate_window_totals(
        _attack_table(output, DATABASE.name).read(), status
    )
    n_late = col("n_late")
    outcome = when(n_late == 0, "kept").when(n_late == col("n_events"), "inserted")
    outcome = outcome.otherwise("updated").alias("outcome")
    return totals.select(
        "window_start", alerts.format_attack_labels(), "n_events", "n_late", outcome
    )


def upsert_attacks(output: Output, log_type: str, attacks: DataFrame) -> None:
    """Upsert attacks by event key and recompute the alerts for the affected windows."""
    table = _attack_table(output, log_type)
    existing = table.read_near(attacks, attacks.schema).join(
        attacks, "event_key", "left_semi"
    )
    combined = attacks.union(existing.select(*attacks.columns))
    group_columns = attacks.drop("n_copies").columns
    table.upsert(
        combined.groupBy(*group_columns).agg(F.max("n_copies").alias("n_copies"))
    )

    status = status_table(output, log_type).read_near(
        attacks, if_missing=_LIVE_COUNTS_SCHEMA
    )
    totals = _aggregate_window_totals(table.read_near(attacks), status)
    updated_alerts = alerts.format_window_alerts(
        totals.join(attacks, list(alerts.WINDOW_KEY), "left_semi")
    )
    alert_table(output, log_type).upsert(updated_alerts.select(*alerts.ALERT_COLUMNS))


def hourly_rule_alerts(
    spark: SparkSession,
    data_dir: str,
    window_seconds: int = HOUR,
    detectors: Sequence[Detector] | None = None,
) -> DataFrame:
    """Build alerts with a configurable window size and detectors (rule-based by default)."""
    labelled = label_logs(LogStore(spark, data_dir), detectors or rule_detectors())
    return alerts.build_window_alerts(labelled, window_seconds)


def attack_incidents(
    spark: SparkSession, data_dir: str, period: TimeRange = ALL_TIME
) -> DataFrame:
    """Group attacks from both logs into per-host incidents to reduce alert volume."""
    store = LogStore(spark, data_dir)
    return alerts.group_into_incidents(
        label_logs(store, load_stored_detectors(store), period)
    )


def web_to_db_attack_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each database attack with its most likely originating web request and client."""
    store = LogStore(spark, data_dir)
    web_detector, db_detector = load_stored_detectors(store)
    return trace_injections(db_detector.label_all(store), web_detector.label_all(store))


def _write_scores(
    store: LogStore, output: Output, channel: Channel, period: TimeRange
) -> DataFrame:
    labelled = load_detector(store.spark, store.root, channel).label_all(store, period)
    scores = labelled.select("event_key", "ts", "class_id", "score", "prediction")
    table = output.table(f"labelled/{channel.name}", day_of="ts")
    return table.replace_range(scores, period).select(*scores.columns)


def _attack_table(output: Output, log_type: str) -> Table:
    return output.table(
        f"attacks/log_type={log_type}", ["event_key"], day_of="window_start"
    )


def _aggregate_window_totals(attacks: DataFrame, status: DataFrame) -> DataFrame:
    """Aggregate stored attacks and live detection counts per window.

    Live detection counts the same on-time attacks, so the two counts are combined with max.
    """
    stored_counts = attacks.groupBy(*alerts.WINDOW_KEY).agg(
        alerts.collect_label_set().alias("labels"),
        sum_if(~col("is_late"), "n_copies").alias("n_timely"),
        sum_if(col("is_late"), "n_copies").alias("n_late"),
    )
    live_counts = status.filter("n_events > 0").select(
        *alerts.WINDOW_KEY, "labels", "n_events", lit(0)
    )
    return (
        stored_counts.union(live_counts)
        .groupBy(*alerts.WINDOW_KEY)
        .agg(
            alerts.merge_label_sets().alias("labels"),
            (F.max("n_timely") + F.sum("n_late")).alias("n_events"),
            F.sum("n_late").alias("n_late"),
        )
    )
