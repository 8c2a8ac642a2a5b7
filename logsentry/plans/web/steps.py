"""Standalone jobs for each web feature extraction step, to help explain a request's score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logsentry.functions import http
from logsentry.operators.requests import (
    port_flags,
    term_flags,
    with_agent_flag,
    with_request_gap,
    with_text_features,
)
from logsentry.plans.web.inputs import load_or_fit_ports, read_requests
from logsentry.sources.logs import LogStore
from logsentry.sources.lookups import read_allowlist, load_vocabulary
from logsentry.sources.tables import Output


def server_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the server-reported timestamp of each request."""
    return read_requests(spark, data_dir).select("event_key", "server_time")


def request_gap(spark: SparkSession, data_dir: str, legacy: bool = False) -> DataFrame:
    """Compute the seconds between each request and the same client's previous request."""
    requests = with_request_gap(read_requests(spark, data_dir), legacy=legacy)
    return requests.select("event_key", "client_ip", "server_time", "request_gap")


def request_gap_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the legacy request gap, which drops the days component."""
    return request_gap(spark, data_dir, legacy=True)


def http_method_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag requests that use a nonstandard HTTP method."""
    method_flag = http.unusual_method(col("method")).alias("unusual_method")
    return read_requests(spark, data_dir).select("event_key", "method", method_flag)


def normalize_user_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each request's user agent for matching against the allowlist."""
    agent = http.normalize_user_agent(col("user_agent_raw")).alias("user_agent")
    return read_requests(spark, data_dir).select("event_key", agent)


def user_agent_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag requests whose user agent is not in the allowlist."""
    allowlist = read_allowlist(LogStore(spark, data_dir))
    flagged = with_agent_flag(read_requests(spark, data_dir), allowlist)
    return flagged.select("event_key", "user_agent", "unknown_agent")


def uri_term_flags(
    spark: SparkSession, data_dir: str, legacy: bool = False
) -> DataFrame:
    """Flag the vocabulary terms that each query string contains."""
    vocabulary = load_vocabulary(LogStore(spark, data_dir))
    requests = with_text_features(read_requests(spark, data_dir), vocabulary, legacy)
    return requests.select("event_key", term_flags(vocabulary).alias("term_flags"))


def uri_term_flags_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the legacy term flags, which use the HTTP method instead of the query string."""
    return uri_term_flags(spark, data_dir, legacy=True)


def status_flags(spark: SparkSession, data_dir: str, legacy: bool = False) -> DataFrame:
    """Encode each request's response status as one flag per status code used by the model."""
    requests = with_text_features(read_requests(spark, data_dir), [], legacy)
    flags = http.status_flags(col("status_text"))
    return requests.select("event_key", flags.alias("status_flags"))


def status_flags_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the legacy status flags, which use the HTTP method instead of the status."""
    return status_flags(spark, data_dir, legacy=True)


def port_one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode each request's server port using the fitted port list."""
    requests = read_requests(spark, data_dir)
    flags = port_flags(load_or_fit_ports(requests, Output(spark, output_dir)))
    return requests.select("event_key", "server_port", flags.alias("port_flags"))
