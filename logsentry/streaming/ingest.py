"""Exactly-once ingestion of log streams into tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    map_values,
    min_by,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from logsentry.functions.times import MICROS_PER_SECOND, utc_day, window_index
from logsentry.operators.alerts import LATENESS_SECONDS
from logsentry.operators.payloads import normalise_missing_payload
from logsentry.operators.windows_tables import (
    DETAIL_COLUMNS,
    EVENT_COLUMNS,
    beat_columns,
)
from logsentry.session import run_concurrently
from logsentry.sources.channels import SECURITY, WINDOWS_CHANNELS, Channel, channel_name
from logsentry.sources.logs import union_batches
from logsentry.sources.pages import filter_malformed_pages, extract_page_events
from logsentry.sources.schemas import WINLOGBEAT
from logsentry.sources.scratch import stage
from logsentry.sources.tables import BatchId, Table
from logsentry.streaming.runner import (
    CATCH_UP,
    SLOT_SECONDS,
    StreamingJobContext,
    TriggerConfig,
    await_all,
    deduplicate_stream,
)

_FRONTIERS_SCHEMA = "log_type string, newest timestamp"
_LATE_EVENTS_SCHEMA = "log_type string, event_key string, ts timestamp, frontier timestamp, behind_us bigint"


def stream_log_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Append deduplicated documents from saved search responses and quarantine malformed pages.

    Spark's state store identifies new keys. It would retain an arbitrary duplicate, so it receives
    only the keys, and the batch handler selects the earliest-arriving record for each.
    """
    job = StreamingJobContext(spark, data_dir, output_dir, pace)
    pages_df = job.logs.table("search_pages")
    key_columns = ["shipper", "event_key"]
    documents_df = extract_page_events(pages_df).filter(col("event_key").isNotNull())
    new_keys_df = deduplicate_stream(documents_df.select(*key_columns)).withColumn(
        "is_new", lit(True)
    )
    logs_table = job.output.table("ingested_logs", day_of="ts")

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        arrival_order = when(
            col("is_new").isNull(), struct("fetched_at", "page_id", "hit_no")
        )
        earliest_df = batch_df.groupBy(*key_columns).agg(
            min_by(struct(*documents_df.columns), arrival_order).alias("document"),
            bool_or("is_new").alias("is_new"),
        )
        logs_table.append(earliest_df.filter("is_new").select("document.*"), batch_id)

    combined_df = documents_df.unionByName(new_keys_df, allowMissingColumns=True)
    quarantine_table = job.output.table("ingest_quarantine", day_of="fetched_at")
    await_all(
        [
            job.start("ingested_logs", combined_df, process_batch, mode="update"),
            job.start(
                "ingest_quarantine",
                filter_malformed_pages(pages_df),
                quarantine_table.append,
            ),
        ]
    )
    ingested_df = logs_table.read(if_missing=documents_df.schema)
    return ingested_df.select(
        *key_columns, "index_name", "page_id", "fetched_at", "ts", "host"
    )


def stream_channel_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Route Windows events to one table per channel and return daily counts for each channel.

    The payload is stored as a map, so keys that first appear mid-stream need no schema evolution.
    """
    job = StreamingJobContext(spark, data_dir, output_dir, pace)
    events_df = job.logs.events(WINLOGBEAT).filter(
        channel_name(*WINDOWS_CHANNELS).isNotNull()
    )
    projected_df = events_df.select(
        *EVENT_COLUMNS,
        *DETAIL_COLUMNS,
        "@timestamp",
        *beat_columns(events_df),
        "event_data",
    )

    def get_channel_table(channel: Channel) -> Table:
        return job.output.table(f"channels/{channel.name.lower()}", day_of="ts")

    def append_channel(
        channel: Channel, batch_df: DataFrame, batch_id: BatchId
    ) -> None:
        channel_df = batch_df.filter(channel.matches())
        get_channel_table(channel).append(
            (
                normalise_missing_payload(channel_df)
                if channel == SECURITY
                else channel_df
            ),
            batch_id,
        )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        run_concurrently(
            spark,
            [
                partial(append_channel, channel, batch_df, batch_id)
                for channel in WINDOWS_CHANNELS
            ],
        )

    job.start("channels", projected_df, process_batch).awaitTermination()
    channel_dfs = [
        get_channel_table(channel)
        .read(projected_df.schema)
        .withColumn("channel", lit(channel.name.lower()))
        for channel in WINDOWS_CHANNELS
    ]
    return _daily_counts(union_batches(*channel_dfs))


def stream_late_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Route late-arriving events to a side table and return that table.

    Lateness is measured against `frontier`, the maximum event time for the log type before the
    event's arrival slot. A Spark watermark would drop late rows and advance only between batches.
    """
    job = StreamingJobContext(spark, data_dir, output_dir, pace)
    late_table = job.output.table("late_events", day_of="indexed_at")
    on_time_table = job.output.table("on_time_events", day_of="ts")
    frontiers_table = job.output.table("state/frontiers", key=["log_type"])
    slot_window = Window.partitionBy("log_type").orderBy(asc_nulls_first("slot"))
    previous_max_ts = F.max("newest").over(
        slot_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    lag_micros = unix_micros("frontier") - unix_micros("ts")
    is_late = zeroifnull("behind_us") > LATENESS_SECONDS * MICROS_PER_SECOND

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        slot_max_df = batch_df.groupBy("log_type", "slot").agg(
            F.max("ts").alias("newest")
        )
        combined_max_df = slot_max_df.unionByName(
            frontiers_table.read(_FRONTIERS_SCHEMA), allowMissingColumns=True
        )
        slots_df = stage(combined_max_df.withColumn("frontier", previous_max_ts))
        joined_df = batch_df.join(slots_df.drop("newest"), ["log_type", "slot"]).drop(
            "slot"
        )
        events_df = joined_df.withColumn("behind_us", lag_micros)
        late_table.append(events_df.filter(is_late), batch_id)
        on_time_table.append(events_df.filter(~is_late), batch_id)
        frontiers_table.upsert(
            slots_df.groupBy("log_type").agg(F.max("newest").alias("newest")), batch_id
        )

    timestamped_df = job.logs.monitored_events().filter(col("ts").isNotNull())
    slotted_df = timestamped_df.withColumn(
        "slot", window_index("indexed_at", SLOT_SECONDS)
    )
    job.start("late_events", slotted_df, process_batch).awaitTermination()
    return late_table.read(_LATE_EVENTS_SCHEMA).select(
        "log_type", "event_key", "ts", "frontier", "behind_us"
    )


def _daily_counts(events_df: DataFrame) -> DataFrame:
    log_day = coalesce(utc_day("ts").cast("string"), lit("undated")).alias("log_day")
    blank_count = array_size(
        F.filter(map_values("event_data"), lambda value: value == "")
    )
    return events_df.groupBy("channel", log_day).agg(
        count("*").alias("n_rows"),
        count_distinct("event_key").alias("n_documents"),
        F.sum(zeroifnull(blank_count)).alias("n_blank"),
    )
