"""Evaluate models against analyst verdicts and measure feature drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count_if,
    explode,
    floor,
    lit,
    max_by,
    struct,
    try_divide,
)

from logsentry.functions.numbers import sum_if
from logsentry.functions.times import utc_day
from logsentry.operators.alerts import BENIGN_LABEL
from logsentry.operators.ordered import ChunkedWindow
from logsentry.sources.scratch import stage

_THRESHOLDS_PER_CHUNK = 1 << 20


def join_latest_verdicts(
    events: DataFrame, verdicts: DataFrame, log_type: str
) -> DataFrame:
    """Inner-join events to their latest `label` for `log_type`. A null label retracts a verdict."""
    latest_labels = (
        verdicts.filter(col("log_type") == log_type)
        .groupBy("event_key")
        .agg(max_by("label", struct("decided_at", "verdict_id")).alias("label"))
        .filter(col("label").isNotNull())
    )
    return events.join(stage(latest_labels), "event_key")


def compute_precision_recall(predictions: DataFrame) -> DataFrame:
    """Compute precision and recall of `prediction` against `label`, per log type and label."""
    is_true = col("truth") == col("label")
    is_predicted = col("prediction") == col("label")
    return (
        predictions.groupBy("log_type", col("label").alias("truth"), "prediction")
        .count()
        .withColumn("label", explode(array_distinct(array("truth", "prediction"))))
        .groupBy("log_type", "label")
        .agg(
            sum_if(is_true, "count").alias("n_true"),
            sum_if(is_predicted, "count").alias("n_predicted"),
            sum_if(is_true & is_predicted, "count").alias("n_correct"),
        )
        .withColumn("precision_rate", try_divide("n_correct", "n_predicted"))
        .withColumn("recall_rate", try_divide("n_correct", "n_true"))
    )


def compute_threshold_curve(examples: DataFrame, margin: Column) -> DataFrame:
    """Compute the ROC curve: true and false positives at or above each observed integer margin."""
    is_benign = col("label") == BENIGN_LABEL
    counts = stage(
        examples.groupBy(margin.cast("long").alias("threshold")).agg(
            count_if(~is_benign).alias("attacks"), count_if(is_benign).alias("clean")
        )
    ).dropna()
    desc_window = ChunkedWindow(
        [], ["depth"], floor(col("depth") / _THRESHOLDS_PER_CHUNK)
    )
    return desc_window.running_sum(
        counts.withColumn("depth", -col("threshold")),
        n_caught=col("attacks"),
        n_false=col("clean"),
    ).select(
        "threshold",
        "n_caught",
        "n_false",
        try_divide("n_caught", counts.agg(F.sum("attacks")).scalar()).alias(
            "caught_rate"
        ),
        try_divide("n_false", counts.agg(F.sum("clean")).scalar()).alias("false_rate"),
    )


def count_prediction_changes(predictions: DataFrame) -> DataFrame:
    """Count events per old and new prediction pair, with each pair's share of its log type."""
    grouped = predictions.groupBy("log_type", "old_prediction", "new_prediction")
    log_type_total = F.sum("n_events").over(Window.partitionBy("log_type"))
    counts = grouped.agg(F.count("*").alias("n_events"))
    return counts.withColumn("share", col("n_events") / log_type_total)


def compute_daily_drift(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each day's exact Kolmogorov-Smirnov distance from all prior days per integer feature.

    The input is scanned once to count rows per feature, value and day. Later steps use the counts.
    """
    daily_counts = stage(
        df.filter(col("ts").isNotNull())
        .select(utc_day("ts").alias("log_day"), *features)
        .unpivot("log_day", list(features), "feature", "value")
        .groupBy("feature", "value", "log_day")
        .agg(F.count("*").alias("today"))
    )
    # Zero-fill every value for every day, since it stays in the baseline on days it does not occur.
    days = daily_counts.agg(collect_set("log_day")).scalar()
    zero_counts = (
        daily_counts.select("feature", "value")
        .distinct()
        .withColumn("days", days)
        .select(
            "feature", "value", explode("days").alias("log_day"), lit(0).alias("today")
        )
    )
    history_window = Window.partitionBy("feature", "value").orderBy("log_day")
    by_day = Window.partitionBy("log_day", "feature")

    def empirical_cdf(count: str) -> Column:
        return try_divide(
            F.sum(count).over(by_day.orderBy("value")), F.sum(count).over(by_day)
        )

    def weighted_mean(count: str) -> Column:
        return try_divide(F.sum(col("value") * col(count)), F.sum(count))

    return (
        daily_counts.unionByName(zero_counts)
        .groupBy("feature", "value", "log_day")
        .agg(F.sum("today").alias("today"))
        .withColumn("earlier", F.sum("today").over(history_window) - col("today"))
        .withColumn("difference", empirical_cdf("today") - empirical_cdf("earlier"))
        .groupBy("log_day", "feature")
        .agg(
            F.sum("today").alias("n_rows"),
            F.sum("earlier").alias("n_baseline"),
            weighted_mean("today").alias("day_mean"),
            weighted_mean("earlier").alias("baseline_mean"),
            F.max(F.abs("difference")).alias("distance"),
        )
        .filter(col("n_baseline") > 0)
    )
