"""Detect attacks that evade the stored models through URL encoding or line splitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, col, posexplode, split, when

from logsentry.functions.http import url_decode
from logsentry.functions.sql_text import extract_command
from logsentry.models.detector import load_stored_db_detector, load_stored_web_detector
from logsentry.operators.alerts import (
    format_attack_labels,
    drop_benign,
    is_attack,
    collect_label_set,
)
from logsentry.operators.columns import with_columns_no_pushdown
from logsentry.operators.requests import with_text_features
from logsentry.operators.statements import merge_multiline_entries, with_sql_features
from logsentry.sources.channels import DATABASE
from logsentry.sources.logs import LogStore
from logsentry.sources.lookups import load_vocabulary


def encoded_web_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that are classified as attacks only after URL-decoding their query string.

    Decoding repeats until the string stops changing, which handles double encoding.
    """
    store = LogStore(spark, data_dir)
    detector = load_stored_web_detector(store)
    query = col("uri_query")
    benign_requests = (
        detector.label_all(store)
        .filter(query.contains("%") & ~is_attack())
        .drop("prediction")
    )
    decoded = with_columns_no_pushdown(
        benign_requests, plain=url_decode(query)
    ).withColumn("uri_query", col("plain"))
    attacks = drop_benign(
        detector.classify(with_text_features(decoded, load_vocabulary(store)))
    )
    columns = [
        "event_key",
        "ts",
        "host",
        "client_ip",
        query.alias("decoded_query"),
        "prediction",
    ]
    return attacks.select(*columns)


def split_statement_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each multiline log entry as a whole, and list the attacks found in its lines.

    An attack with no `line_attacks` evaded line-by-line detection. A benign entry with
    `line_attacks` caused a false positive.
    """
    store = LogStore(spark, data_dir)
    entry_columns = ["event_key", "ts", "host", "n_lines"]
    full_text_and_lines = array_prepend(split("full_text", "\n"), col("full_text"))
    queries = (
        merge_multiline_entries(store.channel(DATABASE))
        .filter(col("n_lines") > 1)
        .select(
            *entry_columns, posexplode(full_text_and_lines).alias("line_no", "query")
        )
        .withColumn("command", extract_command(col("query")))
    )
    is_full_text = col("line_no") == 0
    labelled = load_stored_db_detector(store).classify(with_sql_features(queries))
    return labelled.groupBy(*entry_columns).agg(
        F.max(when(is_full_text, col("prediction"))).alias("prediction"),
        format_attack_labels(collect_label_set(~is_full_text & is_attack())).alias(
            "line_attacks"
        ),
    )
