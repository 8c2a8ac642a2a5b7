"""Log health checks: event volumes, indexing lag, missing records and logging gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    format_string,
    grouping,
    lead,
    lit,
    timestamp_seconds,
    unix_micros,
    when,
    zeroifnull,
)

from logsentry.functions.numbers import sum_if
from logsentry.functions.text import null_to_empty
from logsentry.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    add_seconds,
    format_utc,
    window_index,
)
from logsentry.operators.alerts import LATENESS_SECONDS, WINDOW_SECONDS
from logsentry.operators.ordered import ChunkedWindow, exact_percentiles
from logsentry.sources.scratch import stage

# Message template for a window with no events.
NO_DATA_TEMPLATE = "%s: No Data for the time period %s - %s.\n"

_RECORDS_PER_CHUNK = 1 << 20


def count_hits(events: DataFrame) -> DataFrame:
    """Count hits and distinct documents from both shippers, rolled up by index and channel."""
    channel = null_to_empty(coalesce("log_name", "source")).alias("channel")
    # Duplicates share an index and channel, so document counts are additive across rollup levels.
    per_channel = (
        events.groupBy("shipper", "event_key", "index_name", channel, "ts")
        .count()
        .groupBy("index_name", "channel")
        .agg(
            F.sum("count").alias("n_hits"),
            count("*").alias("n_documents"),
            sum_if(col("ts").isNull(), "count").alias("n_undated"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    scope = when(grouping("index_name") == 1, "all").when(
        grouping("channel") == 1, "index"
    )
    return (
        per_channel.rollup("index_name", "channel")
        .agg(
            scope.otherwise("channel").alias("scope"),
            *(
                F.sum(name).alias(name)
                for name in ("n_hits", "n_documents", "n_undated")
            ),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
        .fillna("")
        .select("scope", *per_channel.columns)
    )


def find_empty_windows(
    events: DataFrame, log_types: Sequence[str], window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Find each log type's empty windows between the first and last event of any type."""
    observed = stage(
        events.select("log_type", window_index("ts", window_seconds).alias("id"))
        .distinct()
        .dropna()
    )
    min_index, max_index = observed.agg(F.min("id"), F.max("id")).first()
    window_indices = range(0) if min_index is None else range(min_index, max_index + 1)
    return report_missing_windows(observed, window_indices, log_types, window_seconds)


def report_missing_windows(
    observed: DataFrame,
    window_indices: range,
    log_types: Sequence[str],
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Report each log type and window index with no matching `(log_type, id)` in `observed`."""
    windows = observed.sparkSession.range(window_indices.start, window_indices.stop)
    start = timestamp_seconds(col("id") * window_seconds)
    end = add_seconds(start, window_seconds)
    message = format_string(
        NO_DATA_TEMPLATE, "log_type", format_utc(start), format_utc(end)
    )
    return (
        windows.withColumn("log_type", explode(lit(list(log_types))))
        .join(observed, ["log_type", "id"], "left_anti")
        .select("log_type", start, end, message)
        .toDF("log_type", "window_start", "window_end", "message")
    )


def find_log_gaps(events: DataFrame, threshold_seconds: int = 15 * MINUTE) -> DataFrame:
    """Find gaps longer than `threshold_seconds` in each host's log.

    A gap that is still open ends at the latest event of any host.
    """
    # Such a gap cannot fit inside a window of the threshold's length, so only the first and last
    # timestamps of each window need comparing.
    window_bounds = stage(
        events.dropna(subset=["host", "ts"])
        .groupBy(
            "log_type", "host", window_index("ts", threshold_seconds).alias("window_no")
        )
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("silent_from"))
    )
    host_window = Window.partitionBy("log_type", "host").orderBy("window_no")
    log_end = window_bounds.agg(F.max("silent_from")).scalar()
    return (
        window_bounds.withColumn("resumed", lead("first_ts").over(host_window))
        .withColumn("silent_to", coalesce("resumed", log_end))
        .select(
            "log_type",
            "host",
            "silent_from",
            "silent_to",
            (unix_micros("silent_to") - unix_micros("silent_from")).alias("silent_us"),
            col("resumed").isNull().alias("is_open"),
        )
        .filter(col("silent_us") > threshold_seconds * MICROS_PER_SECOND)
    )


def compute_indexing_lag(
    events: DataFrame, allowed_lag_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Summarise the lag from event time to indexing per shipper and host, in microseconds."""
    keys, lag = ["shipper", "host"], col("lag")
    lag_histogram = stage(
        events.filter(col("ts").isNotNull())
        .select(
            "shipper",
            null_to_empty("host").alias("host"),
            "event_key",
            (unix_micros("indexed_at") - unix_micros("ts")).alias("lag"),
        )
        .distinct()
        .groupBy(*keys, lag)
        .count()
    )
    counts = lag_histogram.groupBy(*keys).agg(
        F.sum("count").alias("n_documents"),
        sum_if(lag < 0, "count").alias("n_early"),
        sum_if(lag > allowed_lag_seconds * MICROS_PER_SECOND, "count").alias("n_slow"),
        F.max(lag).alias("max_us"),
    )
    percentiles = exact_percentiles(
        lag_histogram, keys, "lag", MICROS_PER_SECOND, p50_us=50, p99_us=99
    )
    return counts.join(percentiles, keys).select(
        *keys, "n_documents", "n_early", "n_slow", "p50_us", "p99_us", "max_us"
    )


def audit_delivery(events: DataFrame) -> DataFrame:
    """Count record number gaps, re-sent records and duplicates per host and Windows channel."""
    keys = ["host", "log_name"]
    record_number = col("record_number")
    records = (
        events.dropna(subset=[*keys, "record_number"])
        .groupBy(*keys, record_number)
        .agg(
            count("*").alias("n_rows"), count_distinct("event_key").alias("n_documents")
        )
    )
    record_window = ChunkedWindow(
        keys, ["record_number"], floor(record_number / _RECORDS_PER_CHUNK)
    )
    gap_size = zeroifnull(record_number - col("previous") - 1)
    return (
        record_window.previous(records, "previous", may_tie=False)
        .groupBy(*keys)
        .agg(
            F.min(record_number).alias("first_record"),
            F.max(record_number).alias("last_record"),
            count("*").alias("n_records"),
            count_if(gap_size > 0).alias("n_holes"),
            F.sum(gap_size).alias("n_missing"),
            F.max(gap_size).alias("longest_hole"),
            (F.sum("n_documents") - count("*")).alias("n_resent"),
            (F.sum("n_rows") - F.sum("n_documents")).alias("n_copies"),
        )
    )
