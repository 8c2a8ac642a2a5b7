"""Evaluate the stored models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_max, col

from logsentry.models.detector import load_stored_db_detector, load_stored_detectors
from logsentry.operators import evaluation
from logsentry.operators.alerts import BENIGN_LABEL
from logsentry.operators.requests import ROW_FEATURES, with_text_features, to_legacy_gap
from logsentry.operators.statements import SQL_FEATURES, extract_line_features
from logsentry.sources.channels import DATABASE, WEB
from logsentry.sources.logs import LogStore, union_batches
from logsentry.sources.lookups import load_vocabulary


def detector_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-label precision and recall for both stored models against the latest verdicts."""
    store = LogStore(spark, data_dir)
    verdicts = store.table("verdicts")
    web_detector, db_detector = load_stored_detectors(store)
    # Score requests before the join because request gaps also depend on requests with no verdict.
    # Database lines are scored independently, so they can be joined first.
    predictions = [
        evaluation.join_latest_verdicts(
            web_detector.label_all(store), verdicts, WEB.name
        ),
        db_detector.label(
            evaluation.join_latest_verdicts(
                store.channel(DATABASE), verdicts, DATABASE.name
            )
        ),
    ]
    combined = union_batches(
        *(df.select("log_type", "label", "prediction") for df in predictions)
    )
    return evaluation.compute_precision_recall(combined)


def detector_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true and false positives at each threshold for the stored database model.

    The threshold applies to the margin: the top attack class score minus the top benign score.
    """
    store = LogStore(spark, data_dir)
    detector = load_stored_db_detector(store)
    lines = evaluation.join_latest_verdicts(
        store.channel(DATABASE), store.table("verdicts"), DATABASE.name
    )
    examples = detector.features(
        lines.select("event_key", "label", "message").distinct()
    )
    scores = detector.predictor.class_scores()

    def max_score(benign: bool) -> Column:
        matching_scores = [
            s
            for c, s in scores.items()
            if (detector.labels.get(c) == BENIGN_LABEL) == benign
        ]
        return array_max(array(*matching_scores).cast("array<double>"))

    return evaluation.compute_threshold_curve(
        examples, max_score(benign=False) - max_score(benign=True)
    )


def feature_fix_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how the stored models' predictions change between legacy and current features."""
    store = LogStore(spark, data_dir)
    web_detector, db_detector = load_stored_detectors(store)
    comparison_columns = [
        "log_type",
        col("prediction").alias("old_prediction"),
        "new_prediction",
    ]

    lines = db_detector.label_all(store).withColumnRenamed(
        "prediction", "new_prediction"
    )
    db_comparison = db_detector.classify(
        extract_line_features(lines, legacy=True)
    ).select("event_key", *comparison_columns)

    required_columns = [
        "log_type",
        "event_key",
        "client_ip",
        "server_time",
        "method",
        *ROW_FEATURES,
    ]
    deduplicated = (
        web_detector.features(store.channel(WEB)).select(*required_columns).distinct()
    )
    requests = web_detector.classify(
        web_detector.context(deduplicated)
    ).withColumnRenamed("prediction", "new_prediction")
    legacy_text_features = with_text_features(
        requests, load_vocabulary(store), legacy=True
    )
    legacy_features = legacy_text_features.withColumn(
        "request_gap", to_legacy_gap(col("request_gap"))
    )
    web_comparison = web_detector.classify(legacy_features).select(*comparison_columns)

    combined = web_comparison.union(db_comparison.distinct().drop("event_key"))
    return evaluation.count_prediction_changes(combined)


def sql_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each day's SQL feature drift against all earlier days, as a retraining signal."""
    features = extract_line_features(LogStore(spark, data_dir).channel(DATABASE))
    return evaluation.compute_daily_drift(features, SQL_FEATURES)
