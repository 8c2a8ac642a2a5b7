"""Parse MySQL general log lines into statements and extract their model features.

`split_lines`, `parse_statements` and `with_sql_features` are stateless, so they also work on
streaming DataFrames. `legacy` selects the original feature definitions; see `functions.sql_text`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    floor,
    get,
    lit,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    when,
)

from logsentry.functions import sql_text
from logsentry.functions.text import null_to_empty
from logsentry.functions.times import parse_instant
from logsentry.operators.ordered import ChunkedWindow
from logsentry.sources.scratch import stage

# Feature columns of the database model, in input order.
SQL_FEATURES = (
    "is_select",
    "is_create",
    "is_insert",
    "is_alter",
    "is_drop",
    "cleaned_length",
    "has_sleep",
    "complexity",
    "has_comment",
    "has_hex",
    "repeats",
)
# Log entry types that contain SQL text.
STATEMENT_TYPES = ("Query", "Execute")

LOG_FILE_COLUMNS = ("host", "source")
POSITION_COLUMNS = (*LOG_FILE_COLUMNS, "byte_offset")

# Size of the log file chunk sorted by a single task.
_CHUNK_BYTES = 16 << 20
_ENTRY_HEADER_PATTERN = r"^[^\t]+\t *([0-9]{1,18}) ([^\t]*)\t"


def split_lines(lines: DataFrame) -> DataFrame:
    """Split `message` on tabs into `server_time`, `entry_field` and `query`.

    Lines without exactly three fields, such as banners or continuation lines, go into `query`.
    """
    fields = col("_fields")
    is_entry = size(fields) == 3
    joined_fields = array_join(fields, " ")
    return (
        lines.withColumn("_fields", split("message", "\t"))
        .withColumns(
            {
                "server_time": when(is_entry, parse_instant(get(fields, 0))),
                "entry_field": when(is_entry, get(fields, 1)).when(
                    fields.isNotNull(), ""
                ),
                "query": when(is_entry, get(fields, 2)).otherwise(joined_fields),
            }
        )
        .drop("_fields")
    )


def parse_statements(lines: DataFrame, legacy: bool = False) -> DataFrame:
    """Add `server_time`, `entry_type`, `query`, `command` and `where_clause` to each line."""
    query = col("query")
    parsed_columns = {
        "entry_type": sql_text.entry_type(col("entry_field"), legacy),
        "command": sql_text.extract_command(query, legacy),
        "where_clause": sql_text.extract_where_clause(query),
    }
    return split_lines(lines).withColumns(parsed_columns).drop("entry_field")


def with_sql_features(statements: DataFrame, legacy: bool = False) -> DataFrame:
    """Add SQL_FEATURES, plus the `is_update` and `is_delete` flags, which no model uses."""
    query = null_to_empty("query")
    return statements.withColumns(
        {
            **sql_text.command_flags(col("command"), legacy),
            "cleaned_length": sql_text.cleaned_length(query),
            "has_sleep": sql_text.has_sleep(query, legacy),
            "complexity": sql_text.complexity_score(query),
            "has_comment": sql_text.has_comment(query, legacy),
            "has_hex": sql_text.has_hex(query),
            "repeats": sql_text.count_adjacent_repeats(query),
        }
    )


def extract_line_features(lines: DataFrame, legacy: bool = False) -> DataFrame:
    """Parse log lines and add their SQL features."""
    return with_sql_features(parse_statements(lines, legacy), legacy)


def file_order_window(*keys: str) -> ChunkedWindow:
    """Return a window partitioned by log file and `keys`, and ordered by byte offset."""
    chunk_id = floor(col("byte_offset") / _CHUNK_BYTES)
    return ChunkedWindow([*LOG_FILE_COLUMNS, *keys], ["byte_offset"], chunk_id)


def parse_entry_headers(lines: DataFrame) -> DataFrame:
    """Filter to entry header lines and extract `connection_id`, `entry_type` and `full_text`."""
    return lines.filter(col("message").rlike(_ENTRY_HEADER_PATTERN)).withColumns(
        {
            "connection_id": regexp_extract(
                "message", _ENTRY_HEADER_PATTERN, 1
            ).try_cast("long"),
            "entry_type": regexp_extract("message", _ENTRY_HEADER_PATTERN, 2),
            "full_text": get(split("message", "\t", 3), 2),
        }
    )


def merge_multiline_entries(lines: DataFrame) -> DataFrame:
    """Return one row per log entry, with its continuation lines appended to `full_text`.

    A continuation line belongs to the nearest preceding header in its file. Lines without a file
    position are dropped, and the rest are deduplicated by position. `message` keeps only the first
    line.
    """
    deduplicated = stage(
        lines.dropna(subset=[*POSITION_COLUMNS, "message"])
        .groupBy(*POSITION_COLUMNS)
        .agg(F.min(struct("event_key", "ts", "message")).alias("line"))
        .select(
            *POSITION_COLUMNS,
            "line.*",
            col("line.message").rlike(_ENTRY_HEADER_PATTERN).alias("is_head")
        )
    )
    # Most lines are headers, so omit their text to reduce the data passed through the window.
    is_header = col("is_head")
    window_input = deduplicated.select(
        *POSITION_COLUMNS, is_header, when(~is_header, col("message")).alias("text")
    )
    continuations = (
        file_order_window()
        .earlier_max(window_input, head_offset=when(is_header, col("byte_offset")))
        .filter(~is_header & col("head_offset").isNotNull())
        .groupBy(*LOG_FILE_COLUMNS, "head_offset")
        .agg(
            sort_array(collect_list(struct("byte_offset", "text")))["text"].alias(
                "tail"
            )
        )
        .withColumnRenamed("head_offset", "byte_offset")
    )
    return (
        parse_entry_headers(
            deduplicated.join(continuations, list(POSITION_COLUMNS), "left")
        )
        .withColumn("full_text", concat_ws("\n", "full_text", "tail"))
        .withColumn("n_lines", coalesce(array_size("tail"), lit(0)).cast("long") + 1)
        .drop("is_head", "tail")
    )


def reconstruct_statements(lines: DataFrame) -> DataFrame:
    """Return deduplicated statements as `full_text`, merging lines if their position is known."""
    columns = ["event_key", "ts", "host", "entry_type", "full_text"]
    lines_without_position = lines.filter(
        col("host").isNull() | col("byte_offset").isNull()
    )
    return (
        merge_multiline_entries(lines)
        .select(*columns)
        .union(parse_entry_headers(lines_without_position).select(*columns).distinct())
        .filter(col("entry_type").isin(*STATEMENT_TYPES))
    )
