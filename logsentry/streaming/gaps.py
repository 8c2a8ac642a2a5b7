"""Streaming computation of the time between each client's requests."""

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lag,
    spark_partition_id,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logsentry.functions.times import window_index, window_start
from logsentry.operators.ordered import ChunkedWindow, time_chunk
from logsentry.operators.requests import gap_since, parse_requests, with_window_gap
from logsentry.sources.channels import WEB
from logsentry.sources.tables import BatchId
from logsentry.streaming.runner import (
    CATCH_UP,
    SLOT_SECONDS,
    StreamingJobContext,
    TriggerConfig,
)

_GAP_COLUMNS = ("event_key", "client_ip", "server_time", "request_gap")
_GAPS_SCHEMA = (
    "event_key string, client_ip string, server_time timestamp, request_gap double"
)
_CLIENT_TIME_SCHEMA = "client_ip string, second long"


def with_client_state(requests: DataFrame) -> DataFrame:
    """Union a stream of parsed requests with the per-client state rows that `RequestBatch` needs.

    Spark's state store holds each client's latest request time, so the cost of a batch depends only
    on the clients in it. Times are pre-aggregated per client within each task, which avoids skew
    from high-volume clients such as proxies.
    """

    def aggregate_latest_per_client(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            latest = (
                pa.table(batch).group_by("client_ip").aggregate([("second", "max")])
            )
            yield from latest.rename_columns({"second_max": "second"}).to_batches()

    def update_client_state(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        previous_times = list(state.getOption or ())
        state.update(
            (max(previous_times + [int(pdf["second"].max()) for pdf in pdfs]),)
        )
        if previous_times:
            yield pd.DataFrame({"client_ip": list(key), "second": previous_times})

    last_seen_df = (
        requests.select("client_ip", unix_seconds("server_time").alias("second"))
        .dropna()
        .mapInArrow(aggregate_latest_per_client, _CLIENT_TIME_SCHEMA)
        .groupBy("client_ip")
        .applyInPandasWithState(
            update_client_state,
            _CLIENT_TIME_SCHEMA,
            "second long",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .select("client_ip", timestamp_seconds("second").alias("server_time"))
    )
    incoming_df = requests.withColumn("origin", spark_partition_id())
    return incoming_df.unionByName(last_seen_df, allowMissingColumns=True)


class RequestBatch:
    """A micro-batch from `with_client_state`, split into `requests` and client last-seen times."""

    def __init__(self, batch_df: DataFrame) -> None:
        self.requests = batch_df.where(col("origin").isNotNull())
        self._remembered = batch_df.where(col("origin").isNull()).select(
            "client_ip", "server_time"
        )

    def with_gaps(self, requests: DataFrame) -> DataFrame:
        """Add `request_gap`, the seconds since the latest of the client's previously received requests.

        The gap is null if that request has a later timestamp. Requests with the same client, slot,
        second and source partition are sorted as a single row, so that duplicates and request
        floods cannot overload a task.
        """
        group_keys = ["client_ip", "_slot", "server_time", "origin"]
        slotted_df = requests.withColumn(
            "_slot", window_start("indexed_at", SLOT_SECONDS)
        )
        groups_df = slotted_df.groupBy(*group_keys).agg(
            F.min("event_key").alias("_leader")
        )
        # State rows have a null slot, so they sort before all requests.
        times_df = groups_df.unionByName(self._remembered, allowMissingColumns=True)
        arrival_window = ChunkedWindow(
            ["client_ip"], ["_slot", "server_time", "_leader"], time_chunk("_slot")
        )
        previous_max_df = arrival_window.earlier_max(
            times_df, _latest=col("server_time")
        )
        previous_in_group = lag("server_time").over(
            Window.partitionBy(*group_keys).orderBy("event_key")
        )
        return (
            slotted_df.join(previous_max_df, group_keys, "left")
            .withColumn("_latest", greatest("_latest", previous_in_group))
            .select(*requests.columns, gap_since(col("_latest")).alias("request_gap"))
        )


def with_slot_gap(requests: DataFrame) -> DataFrame:
    """Add the legacy streaming `request_gap`, which resets in each arrival slot."""
    return with_window_gap(
        requests, "request_gap", window_index("indexed_at", SLOT_SECONDS)
    )


def stream_request_gap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Append each request with the seconds since its client's latest one. State never expires."""
    job = StreamingJobContext(spark, data_dir, output_dir, pace)
    gaps_table = job.output.table("request_gaps", day_of="indexed_at")

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        request_batch = RequestBatch(batch_df)
        gaps_table.append(
            request_batch.with_gaps(request_batch.requests).drop("origin"), batch_id
        )

    job.start(
        "request_gaps", with_client_state(_read_request_timings(job)), process_batch
    ).awaitTermination()
    return gaps_table.read(if_missing=_GAPS_SCHEMA).select(*_GAP_COLUMNS)


def stream_request_gap_legacy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Append each request with its legacy gap, which resets in each arrival slot."""
    job = StreamingJobContext(spark, data_dir, output_dir, pace)
    gaps_table = job.output.table("legacy_request_gaps", day_of="indexed_at")

    def process_batch(requests: DataFrame, batch_id: BatchId) -> None:
        gaps_table.append(with_slot_gap(requests), batch_id)

    job.start(
        "legacy_request_gaps", _read_request_timings(job), process_batch
    ).awaitTermination()
    return gaps_table.read(if_missing=_GAPS_SCHEMA).select(*_GAP_COLUMNS)


def _read_request_timings(job: StreamingJobContext) -> DataFrame:
    requests = parse_requests(job.logs.channel(WEB))
    return requests.select("event_key", "client_ip", "server_time", "indexed_at")
