"""Score the logs incrementally, one period at a time, into cumulative tables."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, zeroifnull

from logsentry.functions.times import TimeRange
from logsentry.models.detector import Detector, load_stored_detectors
from logsentry.session import run_concurrently
from logsentry.sources.channels import MONITORED_CHANNELS, WEB, Channel
from logsentry.sources.logs import LogSnapshot, LogStore, union_batches
from logsentry.sources.scratch import staging_scope
from logsentry.sources.tables import Output, Table, VersionLog, version_number

# Full backfill: the oldest logs, the newest, the range between them, then an overlapping rerun.
BACKFILL_PERIODS = (
    TimeRange.parse(None, "2024-06-05T00:00"),
    TimeRange.parse("2024-06-07T13:30", None),
    TimeRange.parse("2024-06-05T00:00", "2024-06-07T13:30"),
    TimeRange.parse("2024-06-04T18:00", "2024-06-05T14:30"),
)


def incremental_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: TimeRange | None = None,
) -> DataFrame:
    """Score a period of both logs into tables that keep all source fields, features and labels.

    Each run overwrites only the rows in its period; a period with no start also includes events
    with no timestamp. Request gaps are computed over the full log, and `run_no` identifies the run
    that last wrote a row. If `period` is omitted, BACKFILL_PERIODS are run in order. Returns all
    rows in the tables after the write.
    """
    store = LogSnapshot(spark, data_dir)
    output = Output(spark, output_dir)
    (web_detector, db_detector), run_log = load_stored_detectors(store), VersionLog(
        spark, output.path("scored/runs")
    )
    with staging_scope():
        detectors = [
            replace(web_detector, context=web_detector.context.prepared(store)),
            db_detector,
        ]
        for run_period in [period] if period else BACKFILL_PERIODS:
            run_period, run = (
                replace(run_period, with_undated=run_period.start is None),
                run_log.draft(),
            )
            score_period = partial(
                _score, store, output, run_period, version_number(run) + 1
            )
            run_concurrently(
                spark, [partial(score_period, detector) for detector in detectors]
            )
            run_log.publish(
                run, {"start": str(run_period.start), "end": str(run_period.end)}
            )

    scored = union_batches(
        *(scored_table(output, channel).read() for channel in MONITORED_CHANNELS)
    )
    request_gap = when(col("log_type") == WEB.name, zeroifnull("request_gap")).alias(
        "request_gap"
    )
    source_columns = [
        "host",
        col("beat.version").alias("shipper_version"),
        "indexed_at",
        "byte_offset",
    ]
    event_columns = ["log_type", "event_key", "ts"]
    return scored.select(
        *event_columns, "run_no", *source_columns, request_gap, "score", "prediction"
    )


def scored_table(output: Output, channel: Channel) -> Table:
    """Return the table of scored events for `channel`."""
    return output.table(f"scored/{channel.name}", day_of="ts")


def _score(
    store: LogStore, output: Output, period: TimeRange, run_no: int, detector: Detector
) -> None:
    labelled = detector.label_all(store, period).withColumn("run_no", lit(run_no))
    scored_table(output, detector.channel).replace_range(labelled, period)
