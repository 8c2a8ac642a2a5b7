"""Aggregate labelled events into alerts and incidents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    format_string,
    sort_array,
    when,
)

from logsentry.functions.times import add_seconds, window_index, window_start
from logsentry.operators.temporal import number_sessions
from logsentry.sources.channels import DATABASE, WEB

WINDOW_SECONDS = 5
# Allowed lateness: how long after a window ends its events may still be indexed.
LATENESS_SECONDS = 5
INCIDENT_GAP_SECONDS = 300

# The only benign label, and the alert templates. Mail filters depend on the alert wording.
BENIGN_LABEL = "clean"
SUBJECT_TEMPLATE = "ALERT! %s has detected attacks."
BODY_TEMPLATE = "%s has detected the following attacks: %s\n"

WINDOW_KEY = ("log_type", "window_start")
ALERT_COLUMNS = (*WINDOW_KEY, "window_end", "attacks", "n_events", "subject", "body")


def is_attack() -> Column:
    """Return whether `prediction` is anything other than the benign label, including null."""
    return ~col("prediction").eqNullSafe(BENIGN_LABEL)


def is_late(window_seconds: int = WINDOW_SECONDS) -> Column:
    """Return whether an event was indexed too long after its window ended for live detection."""
    deadline = add_seconds(
        window_start("ts", window_seconds), window_seconds + LATENESS_SECONDS
    )
    return col("indexed_at") > deadline


def collect_label_set(where: Column | None = None) -> Column:
    """Aggregate the distinct predictions into a sorted array, optionally filtered by `where`."""
    prediction = col("prediction")
    return sort_array(
        collect_set(prediction if where is None else when(where, prediction))
    )


def merge_label_sets() -> Column:
    """Aggregate the `labels` arrays into their sorted union."""
    return sort_array(array_distinct(flatten(collect_set("labels"))))


def format_attack_labels(labels: Column | str = "labels") -> Column:
    """Format a label array as the space-separated `attacks` column."""
    return array_join(labels, " ").alias("attacks")


def drop_benign(labelled: DataFrame) -> DataFrame:
    """Filter out events predicted to be benign."""
    return labelled.filter(is_attack())


def assign_windows(
    events: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Add the epoch-aligned tumbling `window_start`, dropping events without a timestamp."""
    timestamped = events.filter(col("ts").isNotNull())
    return timestamped.withColumn("window_start", window_start("ts", window_seconds))


def summarise_attacks(
    labelled: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate attacks by `keys` into `labels`, `n_events` and any extra aggregates."""
    aggs = [
        collect_label_set().alias("labels"),
        count("*").alias("n_events"),
        *extra_aggs,
    ]
    return drop_benign(labelled).groupBy(*keys).agg(*aggs)


def summarise_attacks_by_window(
    labelled: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Summarise attacks by log type and window."""
    return summarise_attacks(assign_windows(labelled, window_seconds), WINDOW_KEY)


def with_alert_message(summaries: DataFrame) -> DataFrame:
    """Add `attacks`, `subject` and `body` to attack summaries."""
    return summaries.withColumn("attacks", format_attack_labels()).withColumns(
        {
            "subject": format_string(SUBJECT_TEMPLATE, "log_type"),
            "body": format_string(BODY_TEMPLATE, "log_type", "attacks"),
        }
    )


def format_window_alerts(
    summaries: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Add the remaining ALERT_COLUMNS to per-window attack summaries, keeping other columns."""
    window_end = add_seconds("window_start", window_seconds)
    return with_alert_message(summaries).withColumn("window_end", window_end)


def build_window_alerts(
    labelled: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Build one alert for each log type and window that contains an attack."""
    summaries = summarise_attacks_by_window(labelled, window_seconds)
    return format_window_alerts(summaries, window_seconds).select(*ALERT_COLUMNS)


def with_window_status(windows: DataFrame) -> DataFrame:
    """Add `attacks` and `status` to windows that have `labels`, `n_on_time` and `n_events`."""
    status = when(col("n_on_time") == 0, "no_data").when(col("n_events") > 0, "alert")
    return windows.withColumns(
        {"attacks": format_attack_labels(), "status": status.otherwise(BENIGN_LABEL)}
    )


def merge_window_totals(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return new totals for the windows in `updates`, unioning labels and summing other columns."""
    count_cols = [
        name for name in updates.columns if name not in (*WINDOW_KEY, "labels")
    ]
    matched = existing.join(updates, list(WINDOW_KEY), "left_semi").select(
        *updates.columns
    )
    return (
        updates.union(matched)
        .groupBy(*WINDOW_KEY)
        .agg(
            merge_label_sets().alias("labels"),
            *(F.sum(name).alias(name) for name in count_cols)
        )
    )


def group_into_incidents(
    labelled: DataFrame, gap_seconds: int = INCIDENT_GAP_SECONDS
) -> DataFrame:
    """Sessionize each host's attacks into incidents, split at gaps longer than `gap_seconds`."""
    spans = (
        drop_benign(labelled.dropna(subset=["host", "ts"]))
        .groupBy("host", window_index("ts", gap_seconds))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count_if(col("log_type") == WEB.name).alias("n_web"),
            count_if(col("log_type") == DATABASE.name).alias("n_db"),
            collect_label_set().alias("labels"),
        )
    )
    return (
        number_sessions(spans, ["host"], gap_seconds)
        .groupBy("host", "session_no")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n_web").alias("n_web"),
            F.sum("n_db").alias("n_db"),
            format_attack_labels(merge_label_sets()),
        )
        .drop("session_no")
    )
