"""Log delivery audits. Missing or late events can cause missed detections."""

from pyspark.sql import DataFrame, SparkSession

from logsentry.operators import health
from logsentry.sources.channels import MONITORED_CHANNELS
from logsentry.sources.logs import LogStore
from logsentry.sources.schemas import WINLOGBEAT


def silent_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a "No Data" report for each empty 5-second window of each monitored log."""
    events = LogStore(spark, data_dir).monitored_events()
    return health.find_empty_windows(
        events, [channel.name for channel in MONITORED_CHANNELS]
    )


def host_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than 15 minutes in each host's web or database log."""
    return health.find_log_gaps(LogStore(spark, data_dir).monitored_events())


def indexing_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long documents take to become searchable, per shipper and host."""
    return health.compute_indexing_lag(LogStore(spark, data_dir).all_events())


def shipper_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and duplicate Windows records per host and channel, using record numbers."""
    return health.audit_delivery(LogStore(spark, data_dir).events(WINLOGBEAT))
