"""Build the statements table and the model features derived from it."""

from pyspark.sql import DataFrame, SparkSession

from logsentry.functions.sql_text import COMMANDS, remove_punctuation
from logsentry.functions.text import null_to_empty
from logsentry.functions.times import ALL_TIME, TimeRange
from logsentry.operators.statements import (
    SQL_FEATURES,
    extract_line_features,
    parse_statements,
)
from logsentry.sources.channels import DATABASE
from logsentry.sources.logs import LogStore
from logsentry.sources.tables import Output

_LINE_COLUMNS = ("event_key", "ts", "source", "message")
_PARSED_COLUMNS = ("server_time", "entry_type", "query", "command", "where_clause")
_COMMAND_FLAGS = tuple(f"is_{command}" for command in COMMANDS)


def mysql_statements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: TimeRange = ALL_TIME,
) -> DataFrame:
    """Write each general log line with server time, entry type, query, command and WHERE clause.

    The table keeps all source fields. Each run overwrites only the rows within `period`.
    """
    statements = parse_statements(LogStore(spark, data_dir).channel(DATABASE, period))
    table = Output(spark, output_dir).table("statements", day_of="ts")
    return table.replace_range(statements, period).select(
        *_LINE_COLUMNS, *_PARSED_COLUMNS
    )


def mysql_statements_legacy(
    spark: SparkSession, data_dir: str, period: TimeRange = ALL_TIME
) -> DataFrame:
    """Parse statements using the legacy entry type and command definitions."""
    lines = LogStore(spark, data_dir).channel(DATABASE, period)
    return parse_statements(lines, legacy=True).select(*_LINE_COLUMNS, *_PARSED_COLUMNS)


def sql_features(
    spark: SparkSession, data_dir: str, period: TimeRange = ALL_TIME
) -> DataFrame:
    """Compute the eleven features of the SQL injection model for each line."""
    lines = LogStore(spark, data_dir).channel(DATABASE, period)
    return extract_line_features(lines).select("event_key", "ts", *SQL_FEATURES)


def sql_features_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the legacy entry type, command and features, for models trained on them."""
    features = extract_line_features(
        LogStore(spark, data_dir).channel(DATABASE), legacy=True
    )
    return features.select("event_key", "ts", "entry_type", "command", *SQL_FEATURES)


def sql_command_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all seven command flags and the query without punctuation for each line."""
    features = extract_line_features(LogStore(spark, data_dir).channel(DATABASE))
    cleaned_query = remove_punctuation(null_to_empty("query")).alias("cleaned_query")
    command = null_to_empty("command").alias("command")
    return features.select("event_key", command, *_COMMAND_FLAGS, cleaned_query)


def sql_command_flags_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven legacy command flags, which never match a DELETE."""
    features = extract_line_features(
        LogStore(spark, data_dir).channel(DATABASE), legacy=True
    )
    return features.select("event_key", "command", *_COMMAND_FLAGS)
