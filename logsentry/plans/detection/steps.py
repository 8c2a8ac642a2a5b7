"""Run each scoring and alerting step in isolation over both logs, using the stored models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from logsentry.models.detector import label_logs, load_stored_detectors
from logsentry.operators import alerts as alerting
from logsentry.plans.detection.alerts import write_alerts
from logsentry.session import run_concurrently
from logsentry.sources.alert_tables import alert_table, read_alerts
from logsentry.sources.logs import LogStore
from logsentry.sources.tables import Output


def score_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class id for each event."""
    return _read_labelled_events(spark, data_dir).select(
        "log_type", "event_key", "class_id"
    )


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's class id and label, using 'unknown' for unmapped classes."""
    return _read_labelled_events(spark, data_dir).select(
        "log_type", "event_key", "class_id", "prediction"
    )


def drop_benign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the events labelled as attacks."""
    attacks = alerting.drop_benign(_read_labelled_events(spark, data_dir))
    return attacks.select("log_type", "event_key", "ts", "prediction")


def identify_attacks(
    spark: SparkSession, data_dir: str, legacy: bool = False
) -> DataFrame:
    """Summarise attack labels and counts per log type."""
    summaries = alerting.summarise_attacks(
        _read_labelled_events(spark, data_dir, legacy), ["log_type"]
    )
    return summaries.select("log_type", alerting.format_attack_labels(), "n_events")


def identify_attacks_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise attack labels and counts per log type, using the legacy features."""
    return identify_attacks(spark, data_dir, legacy=True)


def attacks_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise attack labels and counts per log type and 5-second window."""
    summaries = alerting.summarise_attacks_by_window(
        _read_labelled_events(spark, data_dir)
    )
    return summaries.select(
        *alerting.WINDOW_KEY, alerting.format_attack_labels(), "n_events"
    )


def alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build alerts with a subject and body for both logs, without writing them."""
    return alerting.build_window_alerts(_read_labelled_events(spark, data_dir))


def alert_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the alerts for both logs to the alerts table. Reruns are idempotent."""
    store = LogStore(spark, data_dir)
    output = Output(spark, output_dir)
    write_tasks = [
        partial(
            write_alerts,
            detector.label_all(store),
            alert_table(output, detector.channel.name),
        )
        for detector in load_stored_detectors(store)
    ]
    run_concurrently(spark, write_tasks)
    return read_alerts(output)


def _read_labelled_events(
    spark: SparkSession, data_dir: str, legacy: bool = False
) -> DataFrame:
    store = LogStore(spark, data_dir)
    return label_logs(store, load_stored_detectors(store, legacy))
