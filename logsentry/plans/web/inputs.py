"""Shared inputs for the web jobs."""

from pyspark.sql import DataFrame, SparkSession

from logsentry.functions.times import ALL_TIME, TimeRange
from logsentry.operators.requests import fit_ports, parse_requests, collect_ports
from logsentry.sources.channels import WEB
from logsentry.sources.logs import LogStore
from logsentry.sources.tables import Output


def read_requests(
    spark: SparkSession, data_dir: str, period: TimeRange = ALL_TIME
) -> DataFrame:
    """Read and parse the web events within a period."""
    return parse_requests(LogStore(spark, data_dir).channel(WEB, period))


def load_or_fit_ports(requests: DataFrame, output: Output) -> list[str]:
    """Load the stored port list, or fit it on `requests` and save it if it is missing or empty."""
    table = output.table("server_ports")
    stored_ports = collect_ports(table.read()) if table.exists() else []
    return stored_ports or collect_ports(table.replace(fit_ports(requests)))
