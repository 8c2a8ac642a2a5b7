"""Hourly anomaly detection for Windows hosts, based on each host's own history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, log, timestamp_seconds

from logsentry.functions.numbers import sum_if
from logsentry.functions.times import HOUR, window_index, window_start
from logsentry.operators.logons import located
from logsentry.operators.temporal import trailing_sum
from logsentry.sources.channels import (
    APPLICATION,
    SYSTEM,
    WINDOWS_CHANNELS,
    channel_name,
)

ERROR_LEVELS = ("Error", "Critical")
# The columns that identify an event kind.
EVENT_KIND_COLUMNS = ("log_name", "event_id")


def detect_error_spikes(
    events: DataFrame,
    min_errors: int = 5,
    spike_factor: int = 3,
    lookback_hours: int = 24,
) -> DataFrame:
    """Find the hours in which the error count spikes for a host and channel.

    A spike has at least `min_errors` errors and exceeds `spike_factor` times the hourly mean of
    the preceding `lookback_hours`.
    """
    channel = channel_name(SYSTEM, APPLICATION).alias("channel")
    n_errors = col("n_errors")
    hourly_errors = (
        located(events.filter(col("level").isin(*ERROR_LEVELS)))
        .select(
            "event_key",
            "host",
            channel,
            window_index("ts", HOUR).alias("hour"),
            "event_id",
        )
        .filter(col("channel").isNotNull())
        .distinct()
        .groupBy("host", "channel", "hour")
        .agg(
            F.count("*").alias("n_errors"), count_distinct("event_id").alias("n_codes")
        )
    )
    return (
        trailing_sum(
            hourly_errors,
            ["host", "channel"],
            "hour",
            lookback_hours + 1,
            "n_errors",
            "n_recent",
        )
        .withColumn("n_before", col("n_recent") - n_errors)
        .filter(
            (n_errors >= min_errors)
            & (n_errors * lookback_hours > col("n_before") * spike_factor)
        )
        .withColumn("hour_start", timestamp_seconds(col("hour") * HOUR))
        .select("host", "channel", "hour_start", "n_errors", "n_before", "n_codes")
    )


def fit_event_baseline(events: DataFrame) -> DataFrame:
    """Build the baseline by counting events per host and event kind, as `n_kind`."""
    return (
        _select_event_kinds(events)
        .groupBy("host", *EVENT_KIND_COLUMNS)
        .agg(F.count("*").alias("n_kind"))
    )


def compute_hourly_surprisal(events: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute the mean and maximum surprisal per host and hour under the baseline.

    An event's surprisal is the negative log probability of its kind on that host. Add-one smoothing
    is applied to every kind in the baseline and to one shared category for all other kinds.
    """
    n_kinds = baseline.select(*EVENT_KIND_COLUMNS).distinct().agg(F.count("*")).scalar()
    host_totals = baseline.groupBy("host").agg(F.sum("n_kind").alias("n_host"))
    count = col("count")
    surprisal = col("surprise")
    return (
        _select_event_kinds(events)
        .groupBy(
            "host", *EVENT_KIND_COLUMNS, window_start("ts", HOUR).alias("hour_start")
        )
        .count()
        .join(baseline, ["host", *EVENT_KIND_COLUMNS], "left")
        .join(host_totals, "host", "left")
        .fillna(0, subset=["n_kind", "n_host"])
        .withColumn(
            "surprise", log((col("n_host") + n_kinds + 1) / (col("n_kind") + 1))
        )
        .groupBy("host", "hour_start")
        .agg(
            F.sum(count).alias("n_events"),
            sum_if(col("n_kind") == 0, "count").alias("n_unseen"),
            (F.sum(surprisal * count) / F.sum(count)).alias("mean_surprise"),
            F.max(surprisal).alias("max_surprise"),
        )
    )


def _select_event_kinds(events: DataFrame) -> DataFrame:
    has_valid_kind = (
        channel_name(*WINDOWS_CHANNELS).isNotNull() & col("event_id").isNotNull()
    )
    return (
        located(events.filter(has_valid_kind))
        .select("event_key", "host", "ts", *EVENT_KIND_COLUMNS)
        .distinct()
    )
