"""Read log documents from the saved JSON responses of paginated searches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    from_json,
    get,
    lit,
    posexplode,
    posexplode_outer,
    regexp_replace,
    schema_of_variant,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from logsentry.functions.text import any_of, matches_wildcard
from logsentry.sources.logs import unnest_source
from logsentry.sources.schemas import SEARCH_HIT_SCHEMA

LOG_INDEX_PATTERNS = ("winlogbeat-*", "filebeat-*")
LOG_DOC_TYPE = "doc"

_END_SENTINEL = "end of the saved response"
_RESPONSE_SCHEMA = f"struct<hits: struct<total: variant, hits: array<string>>, `{_END_SENTINEL}`: boolean>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory with one response per file, in the format of the `search_pages` table.

    `page_id` is a hash of the file path, and files in the same subdirectory share a `scan_id`.
    """
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    file_path = col("_metadata.file_path")
    return files.select(
        xxhash64(file_path).alias("page_id"),
        xxhash64(regexp_replace(file_path, "/[^/]*$", "")).alias("scan_id"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("value").alias("body"),
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add `hits`, the JSON text of each hit, and `total`, the reported hit count.

    Both are null for a malformed page, i.e. one that is not valid JSON with an array at hits.hits.
    A type mismatch in a hit's field does not invalidate its page.
    """
    # Spark ignores anything after the first JSON value. To detect trailing content, wrap the body
    # in an array and require a sentinel to follow it directly.
    wrapped = concat(lit('{"values":['), "body", lit(f',{{"{_END_SENTINEL}":true}}]}}'))
    parsed = _from_json_no_pushdown(
        wrapped, f"values array<{_RESPONSE_SCHEMA}>, fault string", _STRICT_JSON_OPTIONS
    )
    response, sentinel = (get("parsed.values", index) for index in (0, 1))
    is_valid_json = sentinel[_END_SENTINEL] & col("parsed.fault").isNull()
    hits = when(is_valid_json, response["hits"]["hits"])
    total = response["hits"]["total"]
    has_valid_total = hits.isNotNull() & (schema_of_variant(total) == "BIGINT")
    return (
        pages.withColumn("parsed", parsed)
        .withColumns({"hits": hits, "total": when(has_valid_total, total.cast("long"))})
        .drop("parsed")
    )


def filter_malformed_pages(pages: DataFrame) -> DataFrame:
    """Return only the malformed pages, with their original columns."""
    return parse_pages(pages).filter(col("hits").isNull()).select(*pages.columns)


def extract_page_events(
    pages: DataFrame,
    index_patterns: Sequence[str] = LOG_INDEX_PATTERNS,
    doc_type: str = LOG_DOC_TYPE,
) -> DataFrame:
    """Extract events of the given indices and type from valid pages, with page id and position."""
    matches_index = any_of(
        matches_wildcard(col("_index"), pattern) for pattern in index_patterns
    )
    lineage_cols = ["page_id", "fetched_at", "hit_no"]
    hits = (
        parse_pages(pages)
        .select("page_id", "fetched_at", posexplode("hits").alias("hit_no", "text"))
        .select(
            *lineage_cols,
            _from_json_no_pushdown(col("text"), SEARCH_HIT_SCHEMA).alias("hit"),
        )
        .select(*lineage_cols, "hit.*")
        .filter(matches_index & (col("_type") == doc_type))
    )
    return unnest_source(hits).withColumn(
        "shipper", substring_index("index_name", "-", 1)
    )


def check_scan_totals(pages: DataFrame) -> DataFrame:
    """Reconcile each scan's distinct document count with the total reported by the service."""
    is_first_row_of_page = zeroifnull("hit_no") == 0
    return (
        parse_pages(pages)
        .select(
            "scan_id",
            "total",
            col("hits").isNull().alias("is_bad"),
            posexplode_outer("hits").alias("hit_no", "text"),
        )
        .groupBy("scan_id")
        .agg(
            count_if(is_first_row_of_page).alias("n_pages"),
            count_if("is_bad").alias("n_bad_pages"),
            F.max("total").alias("announced"),
            count("hit_no").alias("n_hits"),
            count_distinct(from_json("text", "_id string")["_id"]).alias("n_documents"),
        )
        .withColumn("is_complete", col("n_documents").eqNullSafe(col("announced")))
    )


def _from_json_no_pushdown(
    json_col: Column, schema: str, options: dict[str, str] | None = None
) -> Column:
    """Wrap `from_json` in a one-row generator so that filter pushdown cannot repeat the parsing."""
    return explode(array(from_json(json_col, schema, options)))
