"""Shadow-mode comparison of candidate detectors with the production detectors."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_distinct, col, count_if, lit, size
from pyspark.sql.streaming import StreamingQuery

from logsentry.models.detector import (
    Detector,
    RequestGaps,
    rule_detectors,
    load_stored_detectors,
)
from logsentry.operators import alerts
from logsentry.operators.requests import with_window_gap
from logsentry.sources.channels import WEB, Channel
from logsentry.sources.logs import LogStore, union_batches
from logsentry.sources.scratch import stage
from logsentry.sources.tables import BatchId, Output, Table, partition_by_hour
from logsentry.streaming.gaps import RequestBatch
from logsentry.streaming.runner import (
    CATCH_UP,
    StreamingJobContext,
    TriggerConfig,
    await_all,
)
from logsentry.streaming.scoring import read_event_stream

DetectorSets = Mapping[str, Sequence[Detector]]


def stream_shadow_detection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    detector_sets: DetectorSets | None = None,
) -> DataFrame:
    """Run several detector sets on on-time events and compare their results per window.

    `detector_sets` maps each name to a set with one detector per log. The defaults are `current`
    (the stored models), `legacy` (the same models with legacy features) and `rule` (the rule-based
    detectors). The result has a row for each window in which any set detects an attack, with each
    set's labels and count, and an `all_agree` flag that is true when the labels are identical.
    """
    if detector_sets is None:
        model_store = LogStore(spark, data_dir)
        current = load_stored_detectors(model_store)
        legacy = load_stored_detectors(model_store, legacy=True)
        detector_sets = {"current": current, "legacy": legacy, "rule": rule_detectors()}
    job = StreamingJobContext(spark, data_dir, output_dir, pace)
    channels = {
        detector.channel
        for detectors in detector_sets.values()
        for detector in detectors
    }
    await_all(
        [_start_shadow_query(job, channel, detector_sets) for channel in channels]
    )

    attack_columns = [f"{name}_attacks" for name in detector_sets]
    count_columns = [f"n_{n}" for n in detector_sets]
    fields = [
        *(f"{name} string" for name in attack_columns),
        *(f"{name} bigint" for name in count_columns),
    ]
    schema = ", ".join(["log_type string", "window_start timestamp", *fields])
    findings_df = union_batches(
        *(_get_findings_table(job.output, channel).read(schema) for channel in channels)
    )
    all_agree = (size(array_distinct(array(*attack_columns))) == 1).alias("all_agree")
    return findings_df.filter(sum(map(col, count_columns)) > 0).select(
        *alerts.WINDOW_KEY, *attack_columns, *count_columns, all_agree
    )


def _start_shadow_query(
    job: StreamingJobContext, channel: Channel, detector_sets: DetectorSets
) -> StreamingQuery:
    """Start or resume the shadow query for a channel.

    Affected windows are rescored in full, since any new event can change its window's legacy gaps.
    """
    events_table = job.output.table(
        f"state/shadow/{channel.name}", division=partition_by_hour("window_start")
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if channel == WEB:
            request_batch = RequestBatch(batch_df)
            batch_df = request_batch.requests
            events_df = request_batch.with_gaps(request_batch.requests)
        else:
            events_df = batch_df
        events_table.append(
            events_table.division.gather(_filter_on_time_events(events_df)), batch_id
        )
        windows_df = _filter_on_time_events(batch_df).select("window_start").distinct()
        window_events_df = stage(
            events_table.read_near(windows_df).join(
                windows_df, "window_start", "left_semi"
            )
        )
        _get_findings_table(job.output, channel).upsert(
            _compare_detectors(window_events_df, channel, detector_sets), batch_id
        )

    return job.start(
        f"shadow_{channel.name}", read_event_stream(job, channel), process_batch
    )


def _filter_on_time_events(events_df: DataFrame) -> DataFrame:
    return alerts.assign_windows(events_df).filter(~alerts.is_late())


def _compare_detectors(
    events_df: DataFrame, channel: Channel, detector_sets: DetectorSets
) -> DataFrame:
    """Aggregate each detector set's attack labels and counts per window.

    Windows without attacks are included so that the upsert overwrites stale findings.
    """
    labelled_dfs = [
        _classify_events(detector, events_df).select(
            *alerts.WINDOW_KEY, "prediction", lit(name).alias("by")
        )
        for name, detectors in detector_sets.items()
        for detector in detectors
        if detector.channel == channel
    ]
    attack_filters = {
        name: (col("by") == name) & alerts.is_attack() for name in detector_sets
    }
    label_aggs = [
        alerts.format_attack_labels(alerts.collect_label_set(attack_filters[n])).alias(
            f"{n}_attacks"
        )
        for n in attack_filters
    ]
    count_aggs = [
        count_if(attack_filters[name]).alias(f"n_{name}") for name in attack_filters
    ]
    return (
        union_batches(*labelled_dfs)
        .groupBy(*alerts.WINDOW_KEY)
        .agg(*label_aggs, *count_aggs)
    )


def _classify_events(detector: Detector, events_df: DataFrame) -> DataFrame:
    if not isinstance(detector.context, RequestGaps):
        return detector.label(events_df)
    features_df = detector.features(events_df)
    if detector.context.legacy:
        features_df = with_window_gap(features_df, "request_gap", col("window_start"))
    return detector.classify(features_df)


def _get_findings_table(output: Output, channel: Channel) -> Table:
    return output.table(
        f"shadow_findings/{channel.name}", ["window_start"], day_of="window_start"
    )
