"""Reconstruct a polling detector's coverage from its poll log, and backfill missed events."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from logsentry.models.detector import label_logs, load_stored_detectors
from logsentry.operators import polls
from logsentry.operators.alerts import summarise_attacks, with_alert_message
from logsentry.operators.requests import with_request_gap
from logsentry.sources.channels import DATABASE, WEB
from logsentry.sources.logs import LogStore, union_batches
from logsentry.sources.tables import Output


def poll_ranges(
    spark: SparkSession, data_dir: str, poll_zone: str = polls.POLL_ZONE
) -> DataFrame:
    """Return each recorded poll's time range and its coverage of seen and missed hits."""
    store = LogStore(spark, data_dir)
    ranges = polls.compute_poll_ranges(store.table("poll_log"), poll_zone)
    return polls.compute_poll_coverage(store.monitored_events(), ranges)


def poll_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_zone: str = polls.POLL_ZONE,
) -> DataFrame:
    """Write the alert for each recorded poll, using only the hits visible to that poll."""
    store = LogStore(spark, data_dir)
    ranges = polls.compute_poll_ranges(store.table("poll_log"), poll_zone)
    web_detector, db_detector = load_stored_detectors(store)
    requests, lines = (
        polls.join_poll_ranges(store.channel(channel), ranges).filter("is_seen")
        for channel in (WEB, DATABASE)
    )
    per_poll_web_detector = replace(
        web_detector, context=partial(with_request_gap, within=["poll_id"])
    )
    labelled = [per_poll_web_detector.label(requests), db_detector.label(lines)]
    predictions = union_batches(
        *(df.select(*polls.RANGE_COLUMNS, "prediction") for df in labelled)
    )

    alerts = with_alert_message(summarise_attacks(predictions, polls.RANGE_COLUMNS))
    columns = [*polls.RANGE_COLUMNS, "attacks", "n_events", "subject", "body"]
    return (
        Output(spark, output_dir).table("poll_alerts").replace(alerts.select(*columns))
    )


def missed_event_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_zone: str = polls.POLL_ZONE,
) -> DataFrame:
    """Label and write the events that all polls missed because of an outage or late indexing."""
    store = LogStore(spark, data_dir)
    ranges = polls.compute_poll_ranges(store.table("poll_log"), poll_zone)
    missed_events = polls.find_missed_events(
        label_logs(store, load_stored_detectors(store)), ranges
    )
    columns = ["log_type", "event_key", "ts", "reason", "prediction"]
    return (
        Output(spark, output_dir)
        .table("missed_events")
        .replace(missed_events.select(*columns))
    )
