"""Loaders for the model lookup tables: allowlist, vocabulary, weights and class labels."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logsentry.functions.text import strip
from logsentry.sources.logs import LogStore
from logsentry.sources.scratch import collect_bounded

# These lookups are inlined as literals in query plans, so their sizes are checked on load.
MAX_TERMS = 5_000
MAX_WEIGHTS = 20_000
MAX_CLASSES = 1_000


def read_allowlist(store: LogStore) -> DataFrame:
    """Read the allowed user agents, dropping blank lines but not trimming or deduplicating."""
    return _drop_blank_lines(store.table("agent_allowlist"))


def read_allowlist_file(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_allowlist`, but read from a text file with one user agent per line."""
    return _drop_blank_lines(spark.read.text(path).toDF("user_agent"))


def load_vocabulary(store: LogStore) -> list[str]:
    """Load the web model's vocabulary terms, ordered by `term_no`."""
    rows = collect_bounded(store.table("uri_vocabulary"), MAX_TERMS, "vocabulary terms")
    return [row.term for row in sorted(rows, key=lambda row: row.term_no)]


def load_weights(store: LogStore, log_type: str) -> dict[int, dict[str, int]]:
    """Load a stored linear model's weights as `{class_id: {feature: weight}}`."""
    weights_df = store.table("model_weights").filter(col("log_type") == log_type)
    weights = defaultdict(dict)
    for row in collect_bounded(
        weights_df, MAX_WEIGHTS, f"weights in the {log_type} model"
    ):
        weights[row.class_id][row.feature] = row.weight
    return dict(weights)


def load_labels(store: LogStore, log_type: str) -> dict[int, str]:
    """Load a stored model's class labels, keyed by class id."""
    labels_df = store.table("class_labels").filter(col("log_type") == log_type)
    rows = collect_bounded(labels_df, MAX_CLASSES, f"classes in the {log_type} model")
    return {row.class_id: row.label for row in rows}


def _drop_blank_lines(df: DataFrame) -> DataFrame:
    return df.filter(strip("user_agent") != "")
