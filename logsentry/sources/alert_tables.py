"""The alerts and status tables shared by all detectors.

Both are partitioned by log type. Each detector writes only to its own partition, so no locking is
needed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from logsentry.sources.channels import MONITORED_CHANNELS, Channel
from logsentry.sources.logs import union_batches
from logsentry.sources.tables import Output, Table

ALERTS_SCHEMA = (
    "log_type string, window_start timestamp, window_end timestamp, attacks string, "
    "n_events bigint, subject string, body string"
)
STATUS_SCHEMA = (
    "log_type string, window_start timestamp, n_on_time bigint, n_late bigint, n_events bigint, "
    "attacks string, status string"
)


def alert_table(output: Output, log_type: str) -> Table:
    """Return the alerts table partition for a log type."""
    return output.table(
        f"alerts/log_type={log_type}", ["window_start"], day_of="window_start"
    )


def status_table(output: Output, log_type: str) -> Table:
    """Return the status table partition for a log type."""
    return output.table(
        f"status/log_type={log_type}", ["window_start"], day_of="window_start"
    )


def read_alerts(
    output: Output, channels: Sequence[Channel] = MONITORED_CHANNELS
) -> DataFrame:
    """Read the current alerts, one per log type and window."""
    return _read_partitions(alert_table, output, channels, ALERTS_SCHEMA)


def read_status(
    output: Output, channels: Sequence[Channel] = MONITORED_CHANNELS
) -> DataFrame:
    """Read the current status of every window for which live detection has received an event."""
    return _read_partitions(status_table, output, channels, STATUS_SCHEMA).drop(
        "labels"
    )


def _read_partitions(
    get_partition: Callable[[Output, str], Table],
    output: Output,
    channels: Sequence[Channel],
    schema: str,
) -> DataFrame:
    partitions = (
        get_partition(output, channel.name).read(schema) for channel in channels
    )
    return union_batches(*partitions).drop("log_day")
