"""Event coverage analysis for a detector that polled the search service."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lag,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from logsentry.functions.times import (
    MINUTE,
    add_seconds,
    local_to_instant,
    window_index,
)

# The polling detector's time zone, allowance for indexing lag, and initial query range length.
POLL_ZONE = "-04:00"
INDEXING_ALLOWANCE_SECONDS = 5
FIRST_RANGE_SECONDS = 5

RANGE_COLUMNS = ("poll_id", "log_type", "range_start", "range_end")


def compute_poll_ranges(polls: DataFrame, time_zone: str = POLL_ZONE) -> DataFrame:
    """Return RANGE_COLUMNS and the poll time, `woke_at`, for each poll.

    Each range starts where the previous range of the same run and log type ended.
    """
    run_window = Window.partitionBy("run_id", "log_type").orderBy(
        "local_time", "poll_id"
    )
    end = timestamp_seconds(unix_seconds("woke_at") - INDEXING_ALLOWANCE_SECONDS)
    start = coalesce(
        lag("range_end").over(run_window),
        add_seconds("range_end", -FIRST_RANGE_SECONDS),
    )
    return (
        polls.withColumn("woke_at", local_to_instant(col("local_time"), time_zone))
        .withColumn("range_end", end)
        .withColumn("range_start", start)
        .select(*RANGE_COLUMNS, "woke_at")
    )


def join_poll_ranges(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Join each event to every poll whose range contains it.

    `is_seen` is true if the event had been indexed by the time of the poll.
    """
    return (
        events.withColumn("minute", window_index("ts", MINUTE))
        .join(_explode_by_minute(ranges), ["log_type", "minute"])
        .filter(_ts_in_range(col("range_start"), col("range_end")))
        .withColumn("is_seen", col("indexed_at") <= col("woke_at"))
        .drop("minute", "woke_at")
    )


def compute_poll_coverage(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count the events in each poll's range that were seen and that were indexed too late."""
    is_seen = col("is_seen")
    counts = (
        join_poll_ranges(events, ranges)
        .groupBy("poll_id")
        .agg(count_if(is_seen).alias("n_seen"), count_if(~is_seen).alias("n_late"))
    )
    return (
        ranges.select(*RANGE_COLUMNS)
        .join(counts, "poll_id", "left")
        .fillna(0, subset=["n_seen", "n_late"])
        .withColumn("no_data", col("n_seen") == 0)
    )


def find_missed_events(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the timestamped events that every poll missed.

    `reason` is 'late' if the event falls within a polled range, and 'outage' otherwise.
    """
    # A minute holds at most 60 ranges per running detector, regardless of log volume.
    polls_by_minute = (
        _explode_by_minute(ranges)
        .groupBy("log_type", "minute")
        .agg(collect_list(struct("range_start", "range_end", "woke_at")).alias("polls"))
    )
    matching_polls = F.filter(
        "polls", lambda poll: _ts_in_range(poll["range_start"], poll["range_end"])
    )
    last_poll_time = col("last_chance")
    return (
        events.filter(col("ts").isNotNull())
        .withColumn("minute", window_index("ts", MINUTE))
        .join(polls_by_minute, ["log_type", "minute"], "left")
        .withColumn("last_chance", array_max(matching_polls["woke_at"]))
        .filter(last_poll_time.isNull() | (col("indexed_at") > last_poll_time))
        .withColumn("reason", when(last_poll_time.isNull(), "outage").otherwise("late"))
        .select(*events.columns, "reason")
    )


def _ts_in_range(start: Column, end: Column) -> Column:
    return (col("ts") >= start) & (col("ts") < end)


def _explode_by_minute(ranges: DataFrame) -> DataFrame:
    """Emit one row per minute each range overlaps, turning the interval join into an equi-join."""
    last_second = add_seconds("range_end", -1)
    minutes = sequence(
        window_index("range_start", MINUTE), window_index(last_second, MINUTE)
    )
    is_non_empty = col("range_start") < col("range_end")
    return ranges.filter(is_non_empty).withColumn("minute", explode(minutes))
