"""Streaming detection of logs that have stopped delivering events."""

import sys
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, unix_micros, when

from logsentry.functions.times import MICROS_PER_SECOND, window_index
from logsentry.operators.alerts import LATENESS_SECONDS, WINDOW_SECONDS, is_late
from logsentry.operators.health import report_missing_windows
from logsentry.sources.channels import MONITORED_CHANNELS, channel_name
from logsentry.sources.tables import BatchId, PartitionSpec
from logsentry.streaming.runner import CATCH_UP, StreamingJobContext, TriggerConfig

_REPORTS_SCHEMA = (
    "log_type string, window_start timestamp, window_end timestamp, message string"
)
_WINDOWS_PER_PART = 1 << 14


def stream_no_data_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Append a "No Data" report for each log and window that closes without an on-time event.

    Windows close based on the latest arrival time across all documents, so traffic from one shipper
    reveals an outage in the other. Late events never retract a report. Unless `pace` limits the
    batch size, a backlog is processed as one batch, because reading one log ahead of the other
    would cause false reports.
    """
    trigger_config = replace(pace, bytes_per_batch=pace.bytes_per_batch or sys.maxsize)
    job = StreamingJobContext(spark, data_dir, output_dir, trigger_config)
    reports_table = job.output.table("no_data", day_of="window_start")
    partition_spec = PartitionSpec("window_range", floor(col("id") / _WINDOWS_PER_PART))
    seen_windows_table = job.output.table(
        "state/heard_windows", division=partition_spec
    )
    progress_table = job.output.table("state/no_data", key=["stream"])

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        arrival_window = window_index("indexed_at", WINDOW_SECONDS)
        first_window, latest_arrival_micros = batch_df.agg(
            F.min(arrival_window), F.max(unix_micros("indexed_at"))
        ).first()
        if latest_arrival_micros is None:
            return
        seen_windows_table.append(
            batch_df.select("log_type", "id").dropna().distinct(), batch_id
        )
        start_window = (
            progress_table.read().first().next_window
            if progress_table.exists()
            else first_window
        )
        closed_windows = range(
            start_window, max(start_window, _first_open_window(latest_arrival_micros))
        )
        seen_df = seen_windows_table.read_near(
            spark.range(closed_windows.start, closed_windows.stop)
        )
        reports_table.append(
            report_missing_windows(
                seen_df, closed_windows, [c.name for c in MONITORED_CHANNELS]
            ),
            batch_id,
        )
        progress_columns = [lit(batch_id.writer), lit(closed_windows.stop).cast("long")]
        progress_table.upsert(
            spark.range(1).select(*progress_columns).toDF("stream", "next_window"),
            batch_id,
        )

    arrivals_df = job.logs.all_events().select(
        "indexed_at",
        channel_name(*MONITORED_CHANNELS).alias("log_type"),
        when(~is_late(), window_index("ts", WINDOW_SECONDS)).alias("id"),
    )
    job.start("no_data", arrivals_df, process_batch).awaitTermination()
    return reports_table.read(if_missing=_REPORTS_SCHEMA).drop("log_day")


def _first_open_window(latest_arrival_micros: int) -> int:
    """Return the index of the first window that can still receive on-time events."""
    cutoff_micros = latest_arrival_micros - LATENESS_SECONDS * MICROS_PER_SECOND
    return (cutoff_micros - 1) // (WINDOW_SECONDS * MICROS_PER_SECOND)
