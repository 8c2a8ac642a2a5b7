"""Jobs that ingest documents into the log store, with completeness checks and deduplication."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    concat_ws,
    count,
    explode,
    lit,
    map_keys,
    max_by,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from logsentry.operators.validation import validation_errors
from logsentry.session import run_concurrently
from logsentry.sources import pages
from logsentry.sources.keys import deduplicate_by_key
from logsentry.sources.logs import LogStore, union_batches
from logsentry.sources.schemas import SHIPPERS
from logsentry.sources.scratch import stage
from logsentry.sources.tables import PartitionSpec, Output, Table

DOCUMENT_KEY = ("shipper", "event_key")
# Hash partitions per shipper. The layout of existing tables depends on this value.
_NUM_DOCUMENT_PARTITIONS = 16


def log_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    index_patterns: Sequence[str] = pages.LOG_INDEX_PATTERNS,
    doc_type: str = pages.LOG_DOC_TYPE,
    response_dir: str | None = None,
) -> DataFrame:
    """Load saved search responses into a table partitioned by day, and quarantine malformed pages.

    The responses come from the `search_pages` table, or from the JSON files in `response_dir`.
    """
    if response_dir:
        responses = pages.read_response_files(spark, response_dir)
    else:
        responses = LogStore(spark, data_dir).table("search_pages")
    output = Output(spark, output_dir)
    events = pages.extract_page_events(responses, index_patterns, doc_type)
    stored, _ = run_concurrently(
        spark,
        [
            partial(output.table("scanned_logs", day_of="ts").replace, events),
            partial(
                output.table("scan_quarantine").replace,
                pages.filter_malformed_pages(responses),
            ),
        ],
    )
    n_payload_keys = zeroifnull(array_size(map_keys("event_data"))).alias(
        "n_payload_keys"
    )
    fields = ["ts", "host", "log_name", "event_id", "source", "message"]
    return stored.select(
        "page_id", "hit_no", "event_key", "index_name", *fields, n_payload_keys
    )


def scan_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each saved scan's document count against the total reported by the search service."""
    return pages.check_scan_totals(LogStore(spark, data_dir).table("search_pages"))


def log_store_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the saved search hits into a document table initialised from the stored logs.

    The table is partitioned by shipper and key hash. A merge rewrites the affected partitions
    (copy-on-write), so reading the table is always a plain scan. For documents that are neither
    duplicated nor replaced, only the keys need to be shuffled.
    """
    store = LogStore(spark, data_dir)
    partition_expr = concat_ws(
        "-", "shipper", pmod(xxhash64("event_key"), lit(_NUM_DOCUMENT_PARTITIONS))
    )
    partition_spec = PartitionSpec("key_part", partition_expr)
    documents = Output(spark, output_dir).table(
        "documents", DOCUMENT_KEY, division=partition_spec
    )
    if not documents.exists():
        deduplicated = deduplicate_by_key(store.all_events(), DOCUMENT_KEY)
        documents.replace(deduplicated.withColumn("outcome", lit("kept")))
    upsert_documents(documents, pages.extract_page_events(store.table("search_pages")))
    return documents.read().select(*DOCUMENT_KEY, "index_name", "ts", "host", "outcome")


def upsert_documents(documents: Table, exported_hits: DataFrame) -> None:
    """Upsert the most recently fetched version of each exported hit.

    `outcome` is "inserted" if the key was missing from the initial load, otherwise "replaced".
    """
    key_cols = list(DOCUMENT_KEY)
    fields = documents.read().drop("outcome", documents.division.name).columns
    last_fetched = max_by(struct(*fields), struct("fetched_at", "page_id", "hit_no"))
    latest = stage(
        exported_hits.filter(col("event_key").isNotNull())
        .withColumn("indexed_at", col("fetched_at"))
        .groupBy(*key_cols)
        .agg(last_fetched.alias("document"))
        .select("document.*")
    )
    outcome = when(col("outcome") != "inserted", "replaced").otherwise("inserted")
    joined = latest.join(
        documents.read_near(latest).select(*key_cols, "outcome"), key_cols, "left"
    )
    documents.upsert(joined.select(*fields, outcome.alias("outcome")))
    documents.compact()


def log_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split raw hits into valid and quarantine tables, and list validation errors per document.

    Other batch jobs can then use `<output_dir>/valid` as their `data_dir`.
    """
    store = LogStore(spark, data_dir)
    output = Output(spark, output_dir)

    def write_valid(shipper: str) -> None:
        valid = store.hits(shipper).filter(size(validation_errors(shipper)) == 0)
        output.table(f"valid/{shipper}_hits").replace(valid)

    def write_quarantine(shipper: str) -> DataFrame:
        validated = store.hits(shipper).withColumn(
            "problems", validation_errors(shipper)
        )
        table = output.table(f"quarantine/{shipper}_hits")
        invalid = table.replace(validated.filter(size("problems") > 0))
        return invalid.select(lit(shipper), "_id", explode("problems"))

    writes = [
        partial(write, shipper)
        for write in (write_quarantine, write_valid)
        for shipper in SHIPPERS
    ]
    error_dfs = run_concurrently(spark, writes)[: len(SHIPPERS)]
    errors = union_batches(*(df.toDF(*DOCUMENT_KEY, "problem") for df in error_dfs))
    return errors.groupBy(*errors.columns).agg(count("*").alias("n_rows"))
