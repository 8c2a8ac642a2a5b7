"""Streaming event classification, using the latest detector at the start of each micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from logsentry.models.detector import Detector, RequestGaps
from logsentry.models.loading import ReloadingDetector
from logsentry.operators.requests import parse_requests
from logsentry.sources.channels import MONITORED_CHANNELS, WEB, Channel
from logsentry.sources.logs import union_batches
from logsentry.sources.tables import BatchId, Output, Table
from logsentry.streaming.gaps import RequestBatch, with_client_state, with_slot_gap
from logsentry.streaming.runner import (
    CATCH_UP,
    StreamingJobContext,
    TriggerConfig,
    await_all,
)

_SCORES_SCHEMA = (
    "log_type string, event_key string, ts timestamp, revision int, class_id bigint, "
    "score double, prediction string"
)


def read_event_stream(job: StreamingJobContext, channel: Channel) -> DataFrame:
    """Read a channel's events as a stream. Web batches must be wrapped in `RequestBatch`."""
    events_df = job.logs.channel(channel)
    if channel != WEB:
        return events_df
    requests_df = parse_requests(events_df).select(
        *events_df.columns, "client_ip", "server_time"
    )
    return with_client_state(requests_df)


def start_labelling(
    job: StreamingJobContext,
    name: str,
    detector: Detector | ReloadingDetector,
    write_batch: Callable[[DataFrame, BatchId], None],
) -> StreamingQuery:
    """Start or resume a query that passes each batch of labelled events to `write_batch`.

    Request gaps are computed in arrival order, and legacy gaps reset in each slot. Any other
    context step is applied to each batch independently.
    """
    get_detector = (
        detector if isinstance(detector, ReloadingDetector) else lambda: detector
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        write_batch(_label_batch(get_detector(), batch_df), batch_id)

    return job.start(
        name, read_event_stream(job, get_detector().channel), process_batch
    )


def start_scoring(
    job: StreamingJobContext, model_dir: str | None = None
) -> list[StreamingQuery]:
    """Start or resume the web and database scoring queries; see `stream_scores`."""

    def start_channel_query(channel: Channel) -> StreamingQuery:
        detector = ReloadingDetector(job.logs.spark, job.logs.root, channel, model_dir)

        def write_batch(labelled_df: DataFrame, batch_id: BatchId) -> None:
            revision = lit(detector.revision).cast("int").alias("revision")
            columns = [
                "log_type",
                "event_key",
                "ts",
                revision,
                "class_id",
                "score",
                "prediction",
            ]
            _get_score_table(job.output, channel).append(
                labelled_df.select(*columns), batch_id
            )

        return start_labelling(
            job, f"live_scores_{channel.name}", detector, write_batch
        )

    return [start_channel_query(channel) for channel in MONITORED_CHANNELS]


def read_scores(output: Output) -> DataFrame:
    """Read the labelled events written by the scoring queries."""
    score_dfs = (
        _get_score_table(output, channel).read(if_missing=_SCORES_SCHEMA)
        for channel in MONITORED_CHANNELS
    )
    return union_batches(*score_dfs).drop("log_day")


def stream_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    model_dir: str | None = None,
) -> DataFrame:
    """Append each event's class, score and label, along with the model revision used.

    A linear model revision written to `model_dir` by `save_revision` applies from the next batch.
    Earlier rows are never rescored, and request gap state is preserved.
    """
    job = StreamingJobContext(spark, data_dir, output_dir, pace)
    await_all(start_scoring(job, model_dir))
    return read_scores(job.output)


def _label_batch(detector: Detector, batch_df: DataFrame) -> DataFrame:
    if detector.channel != WEB:
        return detector.label(batch_df)
    request_batch = RequestBatch(batch_df)
    add_context = detector.context
    if isinstance(add_context, RequestGaps):
        add_context = with_slot_gap if add_context.legacy else request_batch.with_gaps
    return detector.classify(add_context(detector.features(request_batch.requests)))


def _get_score_table(output: Output, channel: Channel) -> Table:
    return output.table(f"live_scores/{channel.name}", day_of="ts")
