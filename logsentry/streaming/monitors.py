"""Stateful streaming jobs that maintain event counts, watch lists and cross-log matches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    struct,
    when,
    window,
)

from logsentry.functions.http import is_suspicious_query
from logsentry.functions.text import contains_any, has_value
from logsentry.functions.times import HOUR, add_seconds, window_index
from logsentry.operators.alerts import WINDOW_KEY, WINDOW_SECONDS, assign_windows
from logsentry.operators.logons import FAILED_LOGON, is_code, located, target_account
from logsentry.operators.payloads import field
from logsentry.operators.requests import parse_requests
from logsentry.sources.channels import DATABASE, SECURITY, WEB
from logsentry.sources.scratch import stage
from logsentry.sources.tables import BatchId, partition_by_hour
from logsentry.streaming.runner import (
    CATCH_UP,
    StreamingJobContext,
    TriggerConfig,
    deduplicate_stream,
)

# Keywords that identify SQL injection in both the web request and the database statement.
INJECTION_MARKERS = ("UNION", "SLEEP")
MATCH_SECONDS = 5
# Rows with a longer indexing lag than this are excluded from matching.
MATCH_LAG_SECONDS = HOUR

_MATCHES_SCHEMA = (
    "marker string, web_event_key string, db_event_key string, host string, web_ts timestamp, "
    "db_ts timestamp"
)


def stream_window_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Maintain event counts per log type and window, including arbitrarily late events.

    Windows never close. State grows with time rather than volume, by 17,280 rows per log per day.
    """
    job = StreamingJobContext(spark, data_dir, output_dir, pace)
    counts_df = (
        assign_windows(job.logs.monitored_events())
        .groupBy(
            *WINDOW_KEY, add_seconds("window_start", WINDOW_SECONDS).alias("window_end")
        )
        .agg(count("*").alias("n_hits"), F.max("indexed_at").alias("last_indexed"))
    )
    return job.keep_current(
        "window_counts", counts_df, WINDOW_KEY, day_of="window_start"
    )


def stream_suspect_clients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    block_threshold: int = 3,
) -> DataFrame:
    """Maintain a block list with one row per client that sent suspicious requests."""
    job = StreamingJobContext(spark, data_dir, output_dir, pace)
    clients_df = (
        parse_requests(job.logs.channel(WEB))
        .filter(is_suspicious_query(col("uri_query")))
        .dropna(subset=["client_ip", "ts"])
        .groupBy("client_ip")
        .agg(
            count("*").alias("n_suspect"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            max_by("uri_query", struct("ts", "event_key")).alias("last_query"),
        )
        .withColumn("is_blocked", col("n_suspect") >= block_threshold)
    )
    return job.keep_current("block_list", clients_df, ["client_ip"])


def stream_failed_logons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    min_failures: int = 5,
) -> DataFrame:
    """Alert on IP addresses with at least `min_failures` failed logons in a sliding window.

    Windows are ten minutes long and slide by five. Failures are counted however late they arrive.
    """
    job = StreamingJobContext(spark, data_dir, output_dir, pace)

    def tag_value(kind: str, value: Column) -> Column:
        return struct(lit(kind).alias("kind"), value.alias("value"))

    # Streaming aggregations do not support distinct counts, and a set of accounts per IP could grow
    # unbounded. Instead, unpivot failures and accounts into rows, then deduplicate and count them.
    unpivoted_df = (
        job.logs.channel(SECURITY)
        .filter(is_code(FAILED_LOGON) & has_value(field("IpAddress")))
        .withColumn("window", window("ts", "10 minutes", "5 minutes"))
        .select(
            field("IpAddress").alias("source_ip"),
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            inline(
                array(
                    tag_value("event", col("event_key")),
                    tag_value("account", target_account()),
                )
            ),
        )
        .filter(col("value").isNotNull())
    )
    key_columns = ["source_ip", "window_start", "window_end"]
    count_columns = ("n_failures", "n_accounts")
    is_event = (col("kind") == "event").cast("long")
    increments_df = (
        deduplicate_stream(unpivoted_df)
        .select(*key_columns, is_event, 1 - is_event)
        .toDF(*key_columns, *count_columns)
    )
    counts_table = job.output.table(
        "state/failed_logons", key_columns, day_of="window_start"
    )
    alerts_table = job.output.table("failed_logons", key_columns, day_of="window_start")

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        windows_df = batch_df.select(*key_columns).distinct()
        stored_df = counts_table.read_near(windows_df, batch_df.schema).join(
            windows_df, key_columns, "left_semi"
        )
        combined_df = batch_df.union(stored_df.select(*batch_df.columns))
        totals_df = stage(
            combined_df.groupBy(*key_columns).agg(
                *(F.sum(name).alias(name) for name in count_columns)
            )
        )
        alerts_table.upsert(
            totals_df.filter(col("n_failures") >= min_failures), batch_id
        )
        counts_table.upsert(totals_df, batch_id)

    job.start(
        "failed_logons", increments_df, process_batch, mode="update"
    ).awaitTermination()
    return alerts_table.read(if_missing=increments_df.schema).select(
        *increments_df.columns
    )


def stream_web_db_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Append web and database event pairs with the same host and marker within `MATCH_SECONDS`.

    Events containing a marker are stored in a table partitioned by hour, and each batch is joined
    with the partitions it overlaps. Matches are therefore not lost to out-of-order arrival, a
    lagging log or clock skew.
    """
    job = StreamingJobContext(spark, data_dir, output_dir, pace)
    requests_df = _explode_markers(parse_requests(job.logs.channel(WEB)), "uri_query")
    events_df = deduplicate_stream(
        requests_df.union(_explode_markers(job.logs.channel(DATABASE), "message"))
    )
    events_table = job.output.table(
        "state/marked_events", division=partition_by_hour("ts")
    )
    matches_table = job.output.table("web_db_matches", day_of="db_ts")
    time_bounds = array(
        *(add_seconds("ts", seconds) for seconds in (-MATCH_SECONDS, MATCH_SECONDS))
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        numbered_df = batch_df.withColumn("batch_no", lit(batch_id.number).cast("long"))
        events_table.append(events_table.division.gather(numbered_df), batch_id)
        candidates_df = events_table.read_near(
            batch_df.select(explode(time_bounds).alias("ts"))
        )
        matches_table.append(
            _join_batch_matches(candidates_df, batch_id.number), batch_id
        )

    job.start(
        "web_db_matches", events_df, process_batch, mode="update"
    ).awaitTermination()
    return matches_table.read(if_missing=_MATCHES_SCHEMA).drop("log_day")


def _explode_markers(events_df: DataFrame, text_column: str) -> DataFrame:
    """Return one row per event and injection marker found in `text_column`."""
    matched_markers = array(
        *(
            when(col(text_column).contains(keyword), keyword)
            for keyword in INJECTION_MARKERS
        )
    )
    marker = explode(array_compact(matched_markers)).alias("marker")
    return (
        located(events_df.filter(contains_any(col(text_column), INJECTION_MARKERS)))
        .filter(col("indexed_at") <= add_seconds("ts", MATCH_LAG_SECONDS))
        .select("log_type", "event_key", "host", "ts", marker)
    )


def _join_batch_matches(events_df: DataFrame, batch_no: int) -> DataFrame:
    """Return the web/database matches whose later-arriving event is in batch `batch_no`."""

    def select_join_side(log_type: str, prefix: str) -> DataFrame:
        column_mapping = {
            name: f"{prefix}_{name}" for name in ("event_key", "ts", "batch_no")
        }
        return (
            events_df.filter(col("log_type") == log_type)
            .drop("log_type")
            .withColumnsRenamed(column_mapping)
        )

    # A time bucket in the join key reduces skew from busy hosts and limits the candidates per row.
    bucket_seconds = 2 * MATCH_SECONDS
    lower_bound, upper_bound = (
        add_seconds("web_ts", s) for s in (-MATCH_SECONDS, MATCH_SECONDS)
    )
    buckets = array(
        window_index(lower_bound, bucket_seconds),
        window_index(upper_bound, bucket_seconds),
    )
    web_df = select_join_side(WEB.name, "web").withColumn("bucket", explode(buckets))
    db_df = select_join_side(DATABASE.name, "db").withColumn(
        "bucket", window_index("db_ts", bucket_seconds)
    )
    return (
        web_df.join(db_df, ["host", "marker", "bucket"])
        .filter(col("db_ts").between(lower_bound, upper_bound))
        .filter(greatest("web_batch_no", "db_batch_no") == batch_no)
        .select("marker", "web_event_key", "db_event_key", "host", "web_ts", "db_ts")
    )
