"""Standalone jobs for each step of reading the log store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, unix_seconds

from logsentry.functions.times import TimeRange, format_utc, local_to_instant
from logsentry.operators.columns import select_existing_columns
from logsentry.operators.requests import parse_requests
from logsentry.plans.store.search import DEFAULT_SEARCH_PERIOD
from logsentry.sources.channels import (
    APPLICATION,
    DATABASE,
    SECURITY,
    SYSTEM,
    WEB,
    channel_name,
)
from logsentry.sources.logs import LogStore
from logsentry.sources.schemas import FILEBEAT, WINLOGBEAT

_SUMMARY_COLUMNS = ("event_key", "ts", "host", "log_name", "level", "source")


def wildcard_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events from the four channels that are matched by wildcard pattern."""
    channel = channel_name(WEB, DATABASE, SYSTEM, SECURITY).alias("channel")
    events = LogStore(spark, data_dir).all_events()
    return events.select("event_key", "log_name", "source", channel).dropna(
        subset="channel"
    )


def match_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events from the Application channel, which is matched by exact name."""
    return (
        LogStore(spark, data_dir)
        .channel(APPLICATION)
        .select("event_key", "ts", "event_id")
    )


def time_range(
    spark: SparkSession, data_dir: str, period: TimeRange = DEFAULT_SEARCH_PERIOD
) -> DataFrame:
    """Return events from all channels within a period."""
    return (
        LogStore(spark, data_dir)
        .all_events(period)
        .select("shipper", "event_key", "ts")
    )


def unnest_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each Windows hit's metadata and scalar source fields into columns."""
    events = LogStore(spark, data_dir).events(WINLOGBEAT)
    fields = ["log_name", "event_id", "process_id", "record_number", "level"]
    return events.select("event_key", "index_name", "doc_type", *fields)


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both shippers' events, filling missing columns with null."""
    events = LogStore(spark, data_dir).all_events()
    return events.select(
        "shipper", "event_key", "log_name", "event_id", "source", "byte_offset"
    )


def select_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = _SUMMARY_COLUMNS
) -> DataFrame:
    """Select the given columns from Filebeat events, ignoring any that are not in the schema."""
    return select_existing_columns(LogStore(spark, data_dir).events(FILEBEAT), columns)


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's raw timestamp string and its parsed value (null if unparseable)."""
    events = LogStore(spark, data_dir).all_events()
    return events.select(
        "shipper", "event_key", col("@timestamp").alias("time_text"), "ts"
    )


def clock_offset(
    spark: SparkSession, data_dir: str, clock_zone: str = "UTC"
) -> DataFrame:
    """Convert each request's server time to an instant and compute its offset from `ts`.

    `clock_zone` is the web servers' time zone: a region ID, or an offset like -04:00.
    """
    requests = parse_requests(LogStore(spark, data_dir).channel(WEB))
    local_time = format_utc("server_time").cast("timestamp_ntz").alias("local_time")
    log_time = local_to_instant(local_time, clock_zone).alias("log_time")
    offset = (unix_seconds("ts") - unix_seconds(log_time)).alias("offset_seconds")
    return requests.select("event_key", "host", local_time, log_time, offset)


def sort_by_timestamp(
    spark: SparkSession, data_dir: str, newest_first: bool = False
) -> DataFrame:
    """Sort all events by timestamp, with nulls last."""
    ts_order = desc_nulls_last("ts") if newest_first else asc_nulls_last("ts")
    events = LogStore(spark, data_dir).all_events().select("shipper", "event_key", "ts")
    return events.orderBy(ts_order, "event_key", "shipper")
