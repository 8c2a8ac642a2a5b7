"""Aggregate the database log by connection and by query fingerprint."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    substring_index,
    when,
)

from logsentry.functions.sql_text import normalize_statement
from logsentry.operators.alerts import is_attack
from logsentry.operators.statements import (
    LOG_FILE_COLUMNS,
    POSITION_COLUMNS,
    STATEMENT_TYPES,
    file_order_window,
    split_lines,
)
from logsentry.sources.scratch import stage


def summarise_connections(entries: DataFrame) -> DataFrame:
    """Aggregate reassembled log entries that have a `prediction` into one row per connection.

    Connection ids get reused, so a new connection begins at each 'Connect' and after each 'Quit'.
    """
    entry_type = col("entry_type")
    is_connect = entry_type == "Connect"
    is_quit = entry_type == "Quit"
    account = when(is_connect, substring_index("full_text", "@", 1)).alias("account")
    events = entries.select(
        *POSITION_COLUMNS, "connection_id", "ts", entry_type, account, "prediction"
    )
    return (
        file_order_window("connection_id")
        .segments(stage(events), "use_no", opens=is_connect, closes=is_quit)
        .groupBy(*LOG_FILE_COLUMNS, "connection_id", "use_no")
        .agg(
            F.min("byte_offset").alias("first_offset"),
            F.max("account").alias("account"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count_if(entry_type.isin(*STATEMENT_TYPES)).alias("n_statements"),
            count_if(is_attack()).alias("n_attacks"),
            bool_or(is_quit).alias("is_closed"),
        )
        .select(
            *LOG_FILE_COLUMNS,
            "first_offset",
            "connection_id",
            "account",
            "first_ts",
            "last_ts",
            "n_statements",
            "n_attacks",
            "is_closed",
        )
    )


def count_query_fingerprints(lines: DataFrame) -> DataFrame:
    """Count logged queries by fingerprint (the query text without literals)."""
    return (
        split_lines(lines)
        .filter(col("entry_field").endswith(" Query"))
        .select(
            "event_key", "ts", "host", normalize_statement(col("query")).alias("shape")
        )
        .distinct()
        .groupBy("shape")
        .agg(
            count("*").alias("n_queries"),
            count_distinct("host").alias("n_hosts"),
            F.min("ts").alias("first_ts"),
            F.min("event_key").alias("example_key"),
        )
    )
