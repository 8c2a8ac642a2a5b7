"""Jobs for web client triage: profiling, behaviour analysis and traffic baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from logsentry.models.clusters import (
    assign_clusters,
    aggregate_client_behaviour,
    fit_clusters,
)
from logsentry.models.detector import load_stored_web_detector
from logsentry.models.saved import save_model
from logsentry.operators import clients, sketches
from logsentry.operators.requests import with_request_gap
from logsentry.plans.web.inputs import read_requests
from logsentry.sources.logs import LogStore
from logsentry.sources.lookups import read_allowlist
from logsentry.sources.scratch import stage
from logsentry.sources.tables import Output


def client_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each client's activity, request timing and detected attacks."""
    store = LogStore(spark, data_dir)
    return clients.build_client_profiles(
        load_stored_web_detector(store).label_all(store)
    )


def top_attacked_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most attacked paths per day and attack type, and how often each was served."""
    store = LogStore(spark, data_dir)
    return clients.rank_attacked_paths(load_stored_web_detector(store).label_all(store))


def web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's requests, splitting on gaps of more than 30 minutes."""
    return clients.sessionize_requests(read_requests(spark, data_dir))


def request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect scanners and floods: clients with 8 or more requests in a 1-minute sliding window."""
    return clients.detect_bursts(read_requests(spark, data_dir))


def periodic_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the regularity of each client's request gaps to detect bots and beaconing."""
    return clients.compute_periodicity(read_requests(spark, data_dir))


def linked_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients connected by shared cookies to detect attackers who rotate IP addresses."""
    return clients.group_clients_by_cookie(read_requests(spark, data_dir))


def unknown_agent_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the user agents that are not in the allowlist.

    New browsers tend to have many distinct clients, while automated tools have few.
    """
    allowlist = read_allowlist(LogStore(spark, data_dir))
    return clients.rank_unknown_agents(read_requests(spark, data_dir), allowlist)


def lookup_list_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per allowlist entry and vocabulary term to find unused and duplicate ones."""
    store = LogStore(spark, data_dir)
    requests = read_requests(spark, data_dir)
    return clients.count_lookup_usage(
        requests, read_allowlist(store), store.table("uri_vocabulary")
    )


def approx_distinct_clients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store hourly client sketches and use them to estimate hourly and daily distinct counts.

    Sketches accumulate across runs. An hour's stored sketch is kept if the logs now contain fewer
    requests for that hour.
    """
    new_sketches = sketches.build_hourly_client_sketches(read_requests(spark, data_dir))
    table = Output(spark, output_dir).table("hourly_clients")
    combined = new_sketches.unionByName(table.read(if_missing=new_sketches.schema))
    most_complete = combined.groupBy("hour_start").agg(
        max_by(struct("*"), "n_requests").alias("hour")
    )
    return sketches.estimate_rolling_clients(
        table.replace(most_complete.select("hour.*"))
    )


def approx_web_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of request gap and byte counts per port, as a traffic baseline."""
    return sketches.estimate_request_quantiles(
        with_request_gap(read_requests(spark, data_dir))
    )


def cluster_clients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save up to five client clusters to distinguish browsers, bots and scanners."""
    behaviour = stage(aggregate_client_behaviour(read_requests(spark, data_dir)))
    model = fit_clusters(behaviour)
    if model is None:
        return behaviour.withColumn("cluster_id", lit(0))
    save_model(spark, Output(spark, output_dir).path("models/client_clusters"), model)
    return assign_clusters(behaviour, model)
