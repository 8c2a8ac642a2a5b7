"""Run each parsing and feature extraction step in isolation to explain a log line's score."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from logsentry.functions import sql_text
from logsentry.functions.text import null_to_empty
from logsentry.operators.statements import split_lines
from logsentry.sources.channels import DATABASE
from logsentry.sources.logs import LogStore


def sql_split_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line into its three tab-separated fields."""
    return _read_lines_with_columns(
        spark, data_dir, "server_time", "entry_field", "query"
    )


def sql_entry_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each line's entry type, without the connection id."""
    return _read_lines_with_columns(
        spark, data_dir, entry_type=sql_text.entry_type(col("entry_field"))
    )


def sql_entry_type_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each line's legacy entry type, which retains a padded connection id."""
    entry_type = sql_text.entry_type(col("entry_field"), legacy=True)
    return _read_lines_with_columns(spark, data_dir, entry_type=entry_type)


def sql_command(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each statement's command (its first word)."""
    return _read_lines_with_columns(
        spark, data_dir, command=sql_text.extract_command(col("query"))
    )


def sql_command_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the legacy command, which drops a character from single-word statements."""
    return _read_lines_with_columns(
        spark, data_dir, command=sql_text.extract_command(col("query"), legacy=True)
    )


def sql_where_clause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text after WHERE in each statement."""
    return _read_lines_with_columns(
        spark, data_dir, where_clause=sql_text.extract_where_clause(col("query"))
    )


def sql_strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove ASCII punctuation from each statement."""
    return _read_lines_with_columns(
        spark,
        data_dir,
        cleaned_query=sql_text.remove_punctuation(null_to_empty("query")),
    )


def sql_cleaned_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each statement's length, excluding ASCII punctuation."""
    return _read_lines_with_columns(
        spark, data_dir, cleaned_length=sql_text.cleaned_length(null_to_empty("query"))
    )


def sql_sleep_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag statements that contain a time-delay keyword."""
    return _read_lines_with_columns(
        spark, data_dir, has_sleep=sql_text.has_sleep(col("query"))
    )


def sql_sleep_flag_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the legacy time-delay flag, which matches only SLEEP."""
    return _read_lines_with_columns(
        spark, data_dir, has_sleep=sql_text.has_sleep(col("query"), legacy=True)
    )


def sql_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clause keywords in each statement."""
    return _read_lines_with_columns(
        spark, data_dir, complexity=sql_text.complexity_score(null_to_empty("query"))
    )


def sql_comment_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag statements that contain a comment marker."""
    return _read_lines_with_columns(
        spark, data_dir, has_comment=sql_text.has_comment(col("query"))
    )


def sql_comment_flag_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the legacy comment flag, which matches only `--`."""
    return _read_lines_with_columns(
        spark, data_dir, has_comment=sql_text.has_comment(col("query"), legacy=True)
    )


def sql_hex_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag statements that contain a hex literal."""
    return _read_lines_with_columns(
        spark, data_dir, has_hex=sql_text.has_hex(col("query"))
    )


def sql_adjacent_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count consecutive duplicate tokens in each statement."""
    return _read_lines_with_columns(
        spark, data_dir, repeats=sql_text.count_adjacent_repeats(null_to_empty("query"))
    )


def _read_lines_with_columns(
    spark: SparkSession, data_dir: str, *columns: str, **derived_columns: Column
) -> DataFrame:
    lines = split_lines(LogStore(spark, data_dir).channel(DATABASE))
    return lines.withColumns(derived_columns).select(
        "event_key", *columns, *derived_columns
    )
