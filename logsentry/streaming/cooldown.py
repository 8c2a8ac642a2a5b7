"""Throttle alert notifications with a cooldown period."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
)

from logsentry.functions.text import null_to_empty
from logsentry.functions.times import MINUTE
from logsentry.models.loading import load_detector
from logsentry.operators.alerts import drop_benign
from logsentry.operators.throttle import assign_cooldown_periods
from logsentry.sources.channels import DATABASE
from logsentry.sources.scratch import stage
from logsentry.sources.tables import BatchId
from logsentry.streaming.runner import CATCH_UP, StreamingJobContext, TriggerConfig

_COOLDOWN_KEY = ["host", "prediction"]
_NOTIFICATIONS_SCHEMA = "host string, prediction string, notified_at timestamp, event_key string, n_held bigint"
# Cooldown state: start time, triggering attack, attack count so far and latest attack key.
_COOLDOWNS_SCHEMA = (
    "host string, prediction string, ts timestamp, event_key string, n_attacks bigint, "
    "last_key string"
)


def stream_alert_cooldown(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = CATCH_UP,
    cooldown_seconds: int = 10 * MINUTE,
    model_dir: str | None = None,
) -> DataFrame:
    """Notify once per cooldown for each host and database attack type, counting suppressed alerts."""
    ctx = StreamingJobContext(spark, data_dir, output_dir, trigger)
    notifications = ctx.output.table("notifications")
    state_table = ctx.output.table("state/open_waits", key=_COOLDOWN_KEY)
    cooldown_window = Window.partitionBy(*_COOLDOWN_KEY).orderBy("wait_no")

    def process_batch(attacks: DataFrame, batch_id: BatchId) -> None:
        cooldowns = stage(
            _compute_cooldowns(
                attacks,
                state_table.read(if_missing=_COOLDOWNS_SCHEMA),
                cooldown_seconds,
            )
            .withColumn("n_held", lag("n_attacks", default=1).over(cooldown_window) - 1)
            .withColumn("is_open", lead("wait_no").over(cooldown_window).isNull())
        )
        new_df = cooldowns.filter("is_new").withColumnRenamed("ts", "notified_at")
        notifications.append(
            new_df.select(*_COOLDOWN_KEY, "notified_at", "event_key", "n_held"),
            batch_id,
        )
        open_df = cooldowns.filter("is_open")
        state_table.upsert(
            open_df.select(*_COOLDOWN_KEY, "ts", "event_key", "n_attacks", "last_key"),
            batch_id,
        )

    predictions = load_detector(spark, data_dir, DATABASE, model_dir).label_all(
        ctx.logs
    )
    attacks = drop_benign(predictions).select(
        null_to_empty("host").alias("host"), "prediction", "indexed_at", "event_key"
    )
    ctx.start("notifications", attacks, process_batch).awaitTermination()
    return notifications.read(if_missing=_NOTIFICATIONS_SCHEMA)


def _compute_cooldowns(
    attacks: DataFrame, state_df: DataFrame, cooldown_seconds: int
) -> DataFrame:
    """Return the cooldowns that a batch of attacks continues or starts; the latter have `is_new`."""
    matched_state = state_df.join(
        attacks.select(*_COOLDOWN_KEY).distinct(), _COOLDOWN_KEY, "left_semi"
    )
    # Duplicates arrive together, so only the last attack of a batch can reappear in the next one.
    new_attacks = (
        attacks.distinct()
        .join(
            matched_state.select(*_COOLDOWN_KEY, "ts", "last_key"),
            _COOLDOWN_KEY,
            "left",
        )
        .filter(~col("event_key").eqNullSafe(col("last_key")))
        .select(
            *_COOLDOWN_KEY,
            greatest("indexed_at", "ts").alias("ts"),
            "event_key",
            lit(1).alias("n_attacks"),
            col("event_key").alias("last_key"),
            lit(True).alias("is_new"),
        )
    )
    attacks_by_ts = (
        new_attacks.unionByName(matched_state.withColumn("is_new", lit(False)))
        .groupBy(*_COOLDOWN_KEY, "ts")
        .agg(
            F.min("event_key").alias("event_key"),
            F.sum("n_attacks").alias("n_attacks"),
            F.max("last_key").alias("last_key"),
            bool_and("is_new").alias("is_new"),
        )
    )
    return (
        assign_cooldown_periods(attacks_by_ts, _COOLDOWN_KEY, cooldown_seconds)
        .groupBy(*_COOLDOWN_KEY, "wait_no")
        .agg(
            F.min("ts").alias("ts"),
            min_by("event_key", "ts").alias("event_key"),
            F.sum("n_attacks").alias("n_attacks"),
            max_by("last_key", "ts").alias("last_key"),
            bool_and("is_new").alias("is_new"),
        )
    )
