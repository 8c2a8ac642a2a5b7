"""Utilities for running streaming queries with exactly-once micro-batch semantics."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from logsentry.session import min_shuffle_partitions
from logsentry.sources.logs import LogStream
from logsentry.sources.scratch import stage_within, staged_bytes, staging_scope
from logsentry.sources.tables import BatchId, Output

# Length of an arrival slot, the `indexed_at` interval in which rows reach a stream. Jobs that
# depend on arrival order require input files that contain complete slots and appear in slot order.
SLOT_SECONDS = 5

_BYTES_PER_CORE = 512 << 20
# Batches are coalesced to about this many rows per task to avoid small files on low-volume streams.
_ROWS_PER_TASK = 5_000
# Bytes of staged batch files per shuffle partition.
_BYTES_PER_PARTITION = 32 << 20

BatchHandler = Callable[[DataFrame, BatchId], None]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and batch size limits for a streaming query.

    The query triggers every `poll_seconds` or, if that is unset, processes the available data and
    stops. A backlog is split into separately committed batches of `files_per_batch` or
    `bytes_per_batch` (512 MB per core by default).
    """

    poll_seconds: float | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int | None = None


CATCH_UP = TriggerConfig()
LIVE = TriggerConfig(poll_seconds=5)


class StreamingJobContext:
    """Input streams, output directory and trigger configuration for a streaming job."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        pace: TriggerConfig,
    ) -> None:
        default_batch_bytes = _BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        rate_limits = {
            "maxBytesPerTrigger": pace.bytes_per_batch or default_batch_bytes
        }
        if pace.files_per_batch:
            rate_limits = {"maxFilesPerTrigger": pace.files_per_batch}
        self.logs = LogStream(spark, data_dir, **rate_limits)
        self.output = Output(spark, output_dir)
        self.pace = pace

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        batch_handler: BatchHandler,
        mode: str = "append",
    ) -> StreamingQuery:
        """Start the named query, or resume it from its checkpoint.

        Spark replays the last batch after a crash. To be idempotent, `batch_handler` must pass the
        `BatchId` to every table write. If it both reads and writes a table, it must write that
        table only after all tables derived from that read.

        Each batch is staged as Parquet, so `batch_handler` gets bounded splits and column pruning.
        A cached batch would expand to many times its file size and be read in full. The shuffle
        partition count scales with the batch, so a backlog creates more tasks, not larger ones.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with staging_scope():
                # Staging evaluates the batch even if all writes skip it, so Spark's state advances.
                batch_df = stage_within(batch_df, self.output.path(f"batches/{name}"))
                num_tasks = 1 + batch_df.count() // _ROWS_PER_TASK
                num_partitions = 1 + staged_bytes(batch_df) // _BYTES_PER_PARTITION
                # Each query has its own session, so this setting does not affect other queries.
                with min_shuffle_partitions(batch_df.sparkSession, num_partitions):
                    batch_handler(batch_df.coalesce(num_tasks), BatchId(name, batch_id))

        writer = (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode(mode)
            .queryName(self.output.path(name))
            .option("checkpointLocation", self.output.path(f"checkpoints/{name}"))
        )
        if self.pace.poll_seconds is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(
            processingTime=f"{self.pace.poll_seconds} seconds"
        ).start()

    def keep_current(
        self,
        name: str,
        aggregated_df: DataFrame,
        key_columns: Sequence[str],
        day_of: str | None = None,
    ) -> DataFrame:
        """Upsert the changed rows of a streaming aggregate into a table, and return the table."""
        table = self.output.table(name, key_columns, day_of=day_of)
        self.start(name, aggregated_df, table.upsert, mode="update").awaitTermination()
        return table.read(if_missing=aggregated_df.schema).select(
            *aggregated_df.columns
        )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update mode.

    Unlike streaming `dropDuplicates`, an aggregation combines duplicates before the shuffle.
    """
    grouped = stream_df.withColumn("_batch_time", current_timestamp()).groupBy(
        *stream_df.columns
    )
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    return grouped.agg(is_new).filter("_is_new").drop("_is_new")


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate, then raise the first failure, if any.

    A failed query does not stop the others.
    """
    failures = []
    for query in queries:
        try:
            query.awaitTermination()
        except StreamingQueryException as failure:
            failures.append(failure)
    if failures:
        raise failures[0]
