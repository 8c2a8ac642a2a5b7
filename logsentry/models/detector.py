"""Detectors that classify the events of one log, shared by batch and streaming jobs."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, create_map, lit, try_element_at

from logsentry.functions.text import has_token
from logsentry.functions.times import ALL_TIME, TimeRange
from logsentry.models.predictors import LinearPredictor, RulePredictor
from logsentry.operators.alerts import BENIGN_LABEL
from logsentry.operators.columns import with_columns_no_pushdown
from logsentry.operators.requests import (
    parse_requests,
    extract_request_features,
    web_model_inputs,
    with_full_log_gap,
    with_source_file_hash,
    with_request_gap,
)
from logsentry.operators.statements import SQL_FEATURES, extract_line_features
from logsentry.sources.channels import DATABASE, WEB, Channel
from logsentry.sources.logs import LogSnapshot, LogStore, union_batches
from logsentry.sources.lookups import (
    read_allowlist,
    load_labels,
    load_vocabulary,
    load_weights,
)
from logsentry.sources.scratch import stage

Step = Callable[[DataFrame], DataFrame]

# Fallback label for unmapped class ids. It is not treated as benign, so it raises alerts.
UNKNOWN = "unknown"


def identity_step(rows: DataFrame) -> DataFrame:
    """Return the input unchanged."""
    return rows


def with_prediction(classified: DataFrame, labels: Mapping[int, str]) -> DataFrame:
    """Add a `prediction` column with the label for each `class_id`."""
    label_map = create_map(*(lit(item) for entry in labels.items() for item in entry))
    label = try_element_at(
        label_map.cast("map<bigint, string>"), col("class_id").cast("long")
    )
    return with_columns_no_pushdown(
        classified, prediction=coalesce(label, lit(UNKNOWN))
    )


@dataclass(frozen=True)
class RequestGaps:
    """Context step for web detectors. Time-range and streaming jobs compute the gaps differently."""

    legacy: bool = False

    def __call__(self, requests: DataFrame) -> DataFrame:
        """Add request gaps computed from the given requests only."""
        return with_request_gap(requests, legacy=self.legacy)

    def in_log(self, store: LogStore, period: TimeRange, features: Step) -> DataFrame:
        """Return the period's requests with their features and gaps computed over the full log."""
        requests = features(with_source_file_hash(store.channel(WEB, period)))
        full_log = parse_requests(with_source_file_hash(store.channel(WEB)))
        return with_full_log_gap(requests, full_log, period, self.legacy)

    def for_model(
        self, store: LogStore, period: TimeRange, features: Step
    ) -> DataFrame:
        """Like `in_log`, but use a single scan for ALL_TIME, as model inputs have few columns."""
        if period == ALL_TIME:
            return self(features(store.channel(WEB)))
        return self.in_log(store, period, features)

    def prepared(self, store: LogSnapshot) -> "PreparedGaps":
        """Stage the snapshot's request times once and return a step reusable across periods."""
        full_log = parse_requests(with_source_file_hash(store.channel(WEB)))
        times = full_log.select("event_key", "origin", "ts", "client_ip", "server_time")
        return PreparedGaps(self.legacy, times=stage(times))


@dataclass(frozen=True, kw_only=True)
class PreparedGaps(RequestGaps):
    """Computes request gaps from a log's staged `times`, for jobs that keep all source fields."""

    times: DataFrame

    def in_log(self, store: LogStore, period: TimeRange, features: Step) -> DataFrame:
        """Return the period's requests with their features and gaps computed over the full log.

        Features are extracted after the shuffle, so each field is shuffled only once. This also
        spreads the extraction across all cores, even if the period spans only a few files.
        """
        events = with_source_file_hash(store.channel(WEB, period))
        requests = parse_requests(events).select(
            *events.columns, "client_ip", "server_time"
        )
        return features(with_full_log_gap(requests, self.times, period, self.legacy))


@dataclass(frozen=True)
class Detector:
    """Pipeline from a channel's events to predictions. Every step is pluggable.

    `features` adds per-event features, `context` adds features that depend on other events,
    `predictor` adds a `class_id`, and `labels` maps class ids to labels.
    """

    channel: Channel
    predictor: Step
    labels: Mapping[int, str]
    features: Step = identity_step
    context: Step = identity_step

    def classify(self, features: DataFrame) -> DataFrame:
        """Add `class_id` and `prediction` to rows whose features are already computed."""
        return with_prediction(self.predictor(features), self.labels)

    def label(self, events: DataFrame) -> DataFrame:
        """Run the full pipeline, preserving the input columns."""
        return self.classify(self.context(self.features(events)))

    def label_all(self, store: LogStore, period: TimeRange = ALL_TIME) -> DataFrame:
        """Label the channel's events in a period, using the full log as context."""
        if isinstance(self.context, RequestGaps):
            return self.classify(self.context.for_model(store, period, self.features))
        if self.context is identity_step:
            return self.label(store.channel(self.channel, period))
        return self.label(store.channel(self.channel)).filter(
            period.contains(col("ts"))
        )


def label_logs(
    store: LogStore, detectors: Sequence[Detector], period: TimeRange = ALL_TIME
) -> DataFrame:
    """Run each detector and union the labelled events, with `log_type` identifying the source."""
    columns = [
        "log_type",
        "event_key",
        "ts",
        "indexed_at",
        "host",
        "class_id",
        "prediction",
    ]
    labelled = (
        detector.label_all(store, period).select(*columns) for detector in detectors
    )
    return union_batches(*labelled)


def sql_inputs() -> dict[str, Column]:
    """Return the database model's input columns, in order and keyed by feature name."""
    return {name: col(name) for name in SQL_FEATURES}


def db_detector(
    predictor: Step, labels: Mapping[int, str], legacy: bool = False
) -> Detector:
    """Build a database detector whose predictor reads `sql_inputs`."""
    return Detector(
        DATABASE, predictor, labels, partial(extract_line_features, legacy=legacy)
    )


def web_detector(
    predictor: Step,
    labels: Mapping[int, str],
    allowlist: DataFrame,
    vocabulary: Sequence[str],
    legacy: bool = False,
) -> Detector:
    """Build a web detector whose predictor reads `web_model_inputs`."""
    features = partial(
        extract_request_features,
        allowlist=allowlist,
        vocabulary=vocabulary,
        legacy=legacy,
    )
    return Detector(WEB, predictor, labels, features, RequestGaps(legacy))


def load_stored_db_detector(models: LogStore, legacy: bool = False) -> Detector:
    """Load the database detector from the linear model in `model_weights` and `class_labels`."""
    predictor = LinearPredictor(load_weights(models, DATABASE.name), sql_inputs())
    return db_detector(predictor, load_labels(models, DATABASE.name), legacy)


def load_stored_web_detector(models: LogStore, legacy: bool = False) -> Detector:
    """Load the web detector from the stored linear model, allowlist and vocabulary."""
    weights = load_weights(models, WEB.name)
    vocabulary = load_vocabulary(models)
    feature_names = {
        name for class_weights in weights.values() for name in class_weights
    }
    ports = sorted(
        name.removeprefix("port_") for name in feature_names if name.startswith("port_")
    )
    terms = [term for term in vocabulary if f"term_{term}" in feature_names]
    predictor = LinearPredictor(weights, web_model_inputs(ports, terms))
    labels = load_labels(models, WEB.name)
    return web_detector(predictor, labels, read_allowlist(models), terms, legacy)


def load_stored_detectors(models: LogStore, legacy: bool = False) -> list[Detector]:
    """Load the web and database detectors from their stored models."""
    return [
        load_stored_web_detector(models, legacy),
        load_stored_db_detector(models, legacy),
    ]


def rule_detectors() -> list[Detector]:
    """Build two simple rule-based detectors. They need no model and show how to write custom ones."""
    query = col("uri_query")
    web_rules = {
        "sqli": has_token(query, "UNION"),
        "xss": has_token(query, "script"),
        "traversal": has_token(query, "passwd"),
    }
    db_rules = {
        "time_based": col("has_sleep") == 1,
        "union": col("repeats") >= 3,
        "hex": col("has_hex") == 1,
    }
    return [
        detector_from_rules(WEB, parse_requests, web_rules),
        detector_from_rules(DATABASE, extract_line_features, db_rules),
    ]


def detector_from_rules(
    channel: Channel, features: Step, rules: Mapping[str, Column]
) -> Detector:
    """Build a detector that assigns the first matching rule's label, defaulting to BENIGN_LABEL."""
    predictor = RulePredictor(
        [(rule, class_id) for class_id, rule in enumerate(rules.values(), 1)]
    )
    return Detector(
        channel, predictor, dict(enumerate([BENIGN_LABEL, *rules])), features
    )
