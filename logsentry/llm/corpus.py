"""Schema conventions and helpers for the document tables used by all corpus operators.

A document has an integer `doc_id` and a `text`. Both are nullable, and duplicate rows are allowed.
Other columns are never read, and a result column overwrites an input column of the same name.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and a non-null `text`."""
    return documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def document_key() -> Column:
    """Return a composite key that identifies a document even if its id is null or reused.

    Duplicate rows share a key. Keys sort by `doc_id`, nulls first.
    """
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check if the CRC-32 of the decimal `doc_id` modulo `num_folds` is `fold`; false if null."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def join_on_document_key(documents: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left join `attributes`, which must have at most one row per document `key`."""
    attribute_cols = [name for name in attributes.columns if name != "key"]
    keyed = documents.drop(*attribute_cols).select(
        struct("*").alias("row"), document_key().alias("key")
    )
    return keyed.join(attributes.hint("shuffle_hash"), "key", "left").select(
        "row.*", *attribute_cols
    )
