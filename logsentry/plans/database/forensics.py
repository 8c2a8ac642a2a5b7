"""Forensic analysis of the database log: full statements, connections, fingerprints and tokens."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, struct

from logsentry.functions.sql_structure import (
    parse_statement_structure,
    structure_columns,
)
from logsentry.models import text
from logsentry.models.detector import load_stored_db_detector
from logsentry.models.saved import save_model
from logsentry.operators.connections import (
    count_query_fingerprints,
    summarise_connections,
)
from logsentry.operators.sketches import find_frequent_tokens
from logsentry.operators.statements import (
    POSITION_COLUMNS,
    merge_multiline_entries,
    split_lines,
    reconstruct_statements,
)
from logsentry.sources.channels import DATABASE
from logsentry.sources.logs import LogStore
from logsentry.sources.scratch import stage
from logsentry.sources.tables import Output

_ENTRY_COLUMNS = (
    *POSITION_COLUMNS,
    "event_key",
    "ts",
    "connection_id",
    "entry_type",
    "full_text",
)


def sql_rejoin_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge multiline log entries into one row per entry."""
    return merge_multiline_entries(LogStore(spark, data_dir).channel(DATABASE)).select(
        *_ENTRY_COLUMNS, "n_lines"
    )


def sql_connection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each database connection's account, statements and detected attacks."""
    store = LogStore(spark, data_dir)
    entries = merge_multiline_entries(store.channel(DATABASE))
    # Score each entry's first line, as the detector does when raising alerts.
    first_lines = entries.select("message", struct(*_ENTRY_COLUMNS).alias("entry"))
    labelled = (
        load_stored_db_detector(store)
        .label(first_lines)
        .select("entry.*", "prediction")
    )
    return summarise_connections(labelled)


def sql_statement_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count queries by fingerprint to surface rare patterns that may indicate injection."""
    return count_query_fingerprints(LogStore(spark, data_dir).channel(DATABASE))


def sql_parsed_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each full statement by its tables, columns, joins, predicates, calls and unions.

    Unlike the `complexity` feature, this ignores case, quoted text and comments.
    """
    statements = reconstruct_statements(LogStore(spark, data_dir).channel(DATABASE))
    metrics = structure_columns(col("structure"))
    return (
        statements.withColumn("structure", parse_statement_structure(col("full_text")))
        .withColumns(metrics)
        .select("event_key", "ts", "host", *metrics)
    )


def approx_frequent_sql_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens that make up roughly 0.2% or more of all logged SQL, using bounded memory."""
    return find_frequent_tokens(
        split_lines(LogStore(spark, data_dir).channel(DATABASE)), "query"
    )


def sql_token_meaning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a word model on the log's vocabulary, and flag lines containing gibberish."""
    lines = split_lines(LogStore(spark, data_dir).channel(DATABASE))
    words = text.extract_statement_words("query").alias("words")
    statements = stage(lines.select("event_key", "ts", words).distinct())
    word_counts = stage(
        statements.select(explode("words").alias("word")).groupBy("word").count()
    )
    model = text.train_word_model(word_counts)
    if model:
        save_model(spark, Output(spark, output_dir).path("models/sql_words"), model)
    return text.flag_gibberish(
        statements, stage(text.find_gibberish_words(word_counts, model))
    )
