"""Jobs that search, count and sort documents across channels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    col,
    inline,
    lit,
    struct,
    when,
)

from logsentry.functions.text import any_of
from logsentry.functions.times import TimeRange
from logsentry.operators.health import count_hits
from logsentry.operators.ordered import with_global_row_number
from logsentry.sources.channels import Channel
from logsentry.sources.logs import LogStore
from logsentry.sources.schemas import FILEBEAT, WINLOGBEAT
from logsentry.sources.tables import Output

DEFAULT_SEARCHES = (
    Channel("security", WINLOGBEAT, "log_name", "?ecurity"),
    Channel("system", WINLOGBEAT, "log_name", "*System*"),
    Channel("application", WINLOGBEAT, "log_name", "Application", exact=True),
    Channel("general", FILEBEAT, "source", r"*\general.log*"),
)
DEFAULT_SEARCH_PERIOD = TimeRange.parse(
    "2024-06-04T08:00", "2024-06-08T20:00", zone="-04:00"
)


def time_range_search(
    spark: SparkSession,
    data_dir: str,
    period: TimeRange = DEFAULT_SEARCH_PERIOD,
    searches: Sequence[Channel] = DEFAULT_SEARCHES,
) -> DataFrame:
    """Run several channel searches over a period, in one pass over each shipper's documents."""

    def is_match(search: Channel) -> Column:
        return (col("shipper") == search.shipper) & search.matches()

    def build_result(search: Channel) -> Column:
        name = lit(search.name).alias("search_name")
        value = col(search.field).alias("channel")
        return when(is_match(search), struct(name, value))

    results = inline(array_compact(array(*map(build_result, searches))))
    events = (
        LogStore(spark, data_dir)
        .all_events(period)
        .filter(any_of(map(is_match, searches)))
    )
    matches = events.select("*", results)
    return matches.select("search_name", "event_key", "index_name", "ts", "channel")


def hit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits and distinct documents per index and channel, per index, and overall."""
    return count_hits(LogStore(spark, data_dir).all_events())


def event_timeline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both shippers' events to one time-ordered table with the union of their columns."""
    table = Output(spark, output_dir).table("timeline")
    sort_keys = [asc_nulls_last("ts"), "event_key", "shipper"]
    timeline = with_global_row_number(
        LogStore(spark, data_dir).all_events(), "row_no", sort_keys, table.replace
    )
    fields = ["ts", "host", "log_name", "event_id", "source", "byte_offset"]
    return timeline.select("row_no", "shipper", "event_key", *fields)
