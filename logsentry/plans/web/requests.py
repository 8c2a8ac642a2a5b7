"""Jobs that build the requests table and the model features derived from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from logsentry.functions.http import extract_custom_referer, status_flags
from logsentry.functions.times import ALL_TIME, TimeRange, window_index
from logsentry.models.detector import RequestGaps, Step
from logsentry.operators.alerts import WINDOW_SECONDS
from logsentry.operators.ordered import with_global_row_number
from logsentry.operators.payloads import field
from logsentry.operators.requests import (
    NUMERIC_FEATURES,
    REQUEST_COLUMNS,
    VOCABULARY_SIZE,
    fit_vocabulary,
    parse_requests,
    port_flags,
    extract_request_features,
    term_flags,
    with_request_gap,
    with_window_gap,
)
from logsentry.plans.web.inputs import load_or_fit_ports, read_requests
from logsentry.sources.channels import WEB
from logsentry.sources.logs import LogStore
from logsentry.sources.lookups import read_allowlist, load_vocabulary
from logsentry.sources.scratch import stage
from logsentry.sources.tables import Output


def iis_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: TimeRange = ALL_TIME,
) -> DataFrame:
    """Write the parsed requests, each with the seconds since the client's previous request.

    Each run overwrites only the rows within `period`. Gaps are computed over the entire log.
    """
    requests = RequestGaps().in_log(LogStore(spark, data_dir), period, parse_requests)
    table = Output(spark, output_dir).table("requests", day_of="ts")
    return table.replace_range(requests.select(*REQUEST_COLUMNS), period).select(
        *REQUEST_COLUMNS
    )


def iis_requests_legacy(
    spark: SparkSession, data_dir: str, period: TimeRange = ALL_TIME
) -> DataFrame:
    """Return the parsed requests with the legacy request gap, which drops the days component."""
    requests = RequestGaps(legacy=True).in_log(
        LogStore(spark, data_dir), period, parse_requests
    )
    return requests.select(*REQUEST_COLUMNS)


def web_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: TimeRange = ALL_TIME,
) -> DataFrame:
    """Compute the web model's features for each request. Gaps are computed over the entire log.

    The first run that finds any port fits the port list and saves it in `output_dir`. Later runs
    reuse that list, so the one-hot encoding keeps the same size and order.
    """
    store = LogStore(spark, data_dir)
    feature_step = _build_feature_step(store, Output(spark, output_dir), legacy=False)
    return _select_model_inputs(
        RequestGaps().for_model(store, period, feature_step), "unusual_method"
    )


def web_features_legacy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the legacy web features, for models that were trained on them.

    `window_gap` is the request gap seen by a detector that resets client state after each window.
    """
    store = LogStore(spark, data_dir)
    features = _build_feature_step(store, Output(spark, output_dir), legacy=True)(
        store.channel(WEB)
    )
    # Break ties among duplicates so that the row with the request gap also gets the window gap.
    with_gap = with_request_gap(features, legacy=True).withColumn(
        "is_tied", col("request_gap") == 0
    )
    with_both_gaps = with_window_gap(
        with_gap, "window_gap", window_index("ts", WINDOW_SECONDS), "is_tied"
    )
    return _select_model_inputs(with_both_gaps, "window_gap")


def fit_uri_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Fit and save the web model's vocabulary: the tokens that occur in the most query strings."""
    vocabulary = stage(fit_vocabulary(read_requests(spark, data_dir), size))
    Output(spark, output_dir).table("uri_vocabulary").replace(
        vocabulary.select("term_no", "term")
    )
    return vocabulary


def sort_by_server_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank requests by server time and by shipping time, and compute the difference in rank."""
    times = read_requests(spark, data_dir).select("event_key", "server_time", "ts")
    server_ranked = with_global_row_number(
        times, "server_no", [asc_nulls_last("server_time"), "event_key"]
    )
    ranked = with_global_row_number(
        server_ranked, "shipped_no", [asc_nulls_last("ts"), "event_key", "server_no"]
    )
    displacement = (col("shipped_no") - col("server_no")).alias("displacement")
    return ranked.select("server_no", "shipped_no", displacement, *times.columns)


def extract_referer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the referer from each request's free-text custom fields."""
    referer = extract_custom_referer(field("CustomFields")).alias("referer")
    return LogStore(spark, data_dir).channel(WEB).select("event_key", "ts", referer)


def _build_feature_step(store: LogStore, output: Output, legacy: bool) -> Step:
    allowlist = read_allowlist(store)
    vocabulary = load_vocabulary(store)
    ports = load_or_fit_ports(parse_requests(store.channel(WEB)), output)
    flags = {
        "port_flags": port_flags(ports),
        "status_flags": status_flags(col("status_text")),
        "term_flags": term_flags(vocabulary),
    }
    return lambda events: extract_request_features(
        events, allowlist, vocabulary, legacy
    ).withColumns(flags)


def _select_model_inputs(features: DataFrame, extra_col: str) -> DataFrame:
    flag_cols = ["port_flags", "status_flags", "term_flags"]
    return features.select(
        "event_key", "ts", *flag_cols, *NUMERIC_FEATURES, extra_col
    ).fillna(0)
