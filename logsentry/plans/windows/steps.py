"""Standalone jobs for each step of flattening Windows events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from logsentry.operators import payloads
from logsentry.operators.windows_tables import (
    APPLICATION_WIDTH,
    HEX_ID_KEYS,
    beat_columns,
)
from logsentry.sources.channels import APPLICATION, SECURITY, SYSTEM
from logsentry.sources.logs import LogStore
from logsentry.sources.schemas import WINLOGBEAT


def widen_event_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten System event payloads into one column per distinct key."""
    events = LogStore(spark, data_dir).channel(SYSTEM)
    return events.select(
        "event_key", *payloads.payload_columns(payloads.collect_payload_keys(events))
    )


def trailing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the last 27 payload columns of Application events."""
    events = LogStore(spark, data_dir).channel(APPLICATION)
    keys = payloads.collect_last_payload_keys(events, APPLICATION_WIDTH)
    return events.select("event_key", *payloads.payload_columns(keys))


def flatten_beat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the shipper fields of each Security event, excluding the version."""
    events = LogStore(spark, data_dir).channel(SECURITY)
    return events.select("event_key", *beat_columns(events, without=["version"]))


def blank_dashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode Security payloads into one row per field, replacing '-' and null values with ''."""
    events = payloads.normalise_missing_payload(
        LogStore(spark, data_dir).channel(SECURITY)
    )
    return events.select("event_key", explode("event_data").alias("field", "cell"))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in Windows event source fields with '' for strings and 0 for numbers."""
    events = LogStore(spark, data_dir).events(WINLOGBEAT)
    selected = events.select(
        "event_key", "host", "log_name", "level", "event_id", "process_id"
    )
    return selected.fillna("").fillna(0)


def decode_hex_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert Security process and logon IDs from hex to decimal (null if missing or invalid)."""
    events = payloads.decode_payload_ids(
        LogStore(spark, data_dir).channel(SECURITY), HEX_ID_KEYS
    )
    return events.select("event_key", *payloads.payload_columns(HEX_ID_KEYS))
