"""Streaming attack detection service.

Each micro-batch is scored, aggregated by window, and merged into the stored window totals, so an
alert is written by the same batch that contains the attack. A watermarked aggregation would delay
the alert until newer events arrived, and never emit it if the attack stopped the log.

A model, vocabulary or allowlist saved while the service is running applies from the next batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from logsentry.models.detector import Detector
from logsentry.models.loading import ReloadingDetector
from logsentry.operators import alerts
from logsentry.sources.alert_tables import (
    alert_table,
    read_alerts,
    read_status,
    status_table,
)
from logsentry.sources.channels import DATABASE, WEB
from logsentry.sources.scratch import stage
from logsentry.sources.tables import BatchId, Output
from logsentry.streaming.runner import (
    CATCH_UP,
    LIVE,
    StreamingJobContext,
    TriggerConfig,
    await_all,
)
from logsentry.streaming.scoring import start_labelling


def start_detection(
    job: StreamingJobContext, detector: Detector | ReloadingDetector
) -> StreamingQuery:
    """Start or resume a query that updates the alert and status tables for the detector's log."""
    log_type = detector.channel.name

    def write_batch(labelled_df: DataFrame, batch_id: BatchId) -> None:
        _write_detection_batch(labelled_df, batch_id, job.output, log_type)

    return start_labelling(job, f"detection_{log_type}", detector, write_batch)


def start_service(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    pace: TriggerConfig = LIVE,
    web_model_dir: str | None = None,
    db_model_dir: str | None = None,
    legacy: bool = False,
) -> dict[str, StreamingQuery]:
    """Start the web and database detection queries and return them keyed by log type.

    Each query can be stopped and resumed independently.
    """
    job = StreamingJobContext(spark, data_dir, output_dir, pace)
    detectors = [
        ReloadingDetector(spark, data_dir, WEB, web_model_dir, legacy),
        ReloadingDetector(spark, data_dir, DATABASE, db_model_dir, legacy),
    ]
    # Load both detectors up front so that an invalid model fails before any query starts.
    log_types = [detector().channel.name for detector in detectors]
    return {
        log_type: start_detection(job, detector)
        for log_type, detector in zip(log_types, detectors)
    }


def stream_detection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    web_model_dir: str | None = None,
    db_model_dir: str | None = None,
    legacy: bool = False,
) -> DataFrame:
    """Run web and database detection concurrently and return the status of every window."""
    output = Output(spark, output_dir)
    queries = start_service(
        spark, data_dir, output.root, pace, web_model_dir, db_model_dir, legacy
    )
    await_all(queries.values())
    return read_status(output)


def stream_db_detection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    model_dir: str | None = None,
    legacy: bool = False,
) -> DataFrame:
    """Run detection on the database log and return one alert per window with on-time attacks."""
    job = StreamingJobContext(spark, data_dir, output_dir, pace)
    detector = ReloadingDetector(spark, data_dir, DATABASE, model_dir, legacy)
    start_detection(job, detector).awaitTermination()
    return read_alerts(job.output, [DATABASE])


def stream_web_detection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    model_dir: str | None = None,
    legacy: bool = False,
) -> DataFrame:
    """Run detection on web requests and return one alert per window with on-time attacks."""
    job = StreamingJobContext(spark, data_dir, output_dir, pace)
    detector = ReloadingDetector(spark, data_dir, WEB, model_dir, legacy)
    start_detection(job, detector).awaitTermination()
    return read_alerts(job.output, [WEB])


def _write_detection_batch(
    labelled_df: DataFrame, batch_id: BatchId, output: Output, log_type: str
) -> None:
    """Merge a batch into the window status table and upsert alerts for windows with new attacks."""
    is_late = alerts.is_late()
    is_on_time_attack = ~is_late & alerts.is_attack()
    batch_totals_df = stage(
        alerts.assign_windows(labelled_df)
        .groupBy(*alerts.WINDOW_KEY)
        .agg(
            count_if(~is_late).alias("n_on_time"),
            count_if(is_late).alias("n_late"),
            count_if(is_on_time_attack).alias("n_events"),
            alerts.collect_label_set(is_on_time_attack).alias("labels"),
        )
    )
    window_status_table = status_table(output, log_type)
    stored_df = window_status_table.read_near(
        batch_totals_df, if_missing=batch_totals_df.schema
    ).withColumn("n_new", lit(0))
    totals_df = alerts.merge_window_totals(
        batch_totals_df.withColumn("n_new", col("n_events")), stored_df
    )
    alerts_df = alerts.format_window_alerts(totals_df.filter(col("n_new") > 0))
    alert_table(output, log_type).upsert(
        alerts_df.select(*alerts.ALERT_COLUMNS), batch_id
    )
    window_status_table.upsert(
        alerts.with_window_status(totals_df.drop("n_new")), batch_id
    )
