"""Key discovery, profiling and flattening for the `event_data` map of Windows events."""

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    map_keys,
    posexplode_outer,
    transform_values,
    try_divide,
    when,
)

from logsentry.functions.numbers import decode_hex, is_prefixed_hex
from logsentry.functions.text import has_value, null_to_empty
from logsentry.sources.scratch import collect_bounded, stage

# Above this many keys a wide table is impractical, and the payload should stay a map.
MAX_PAYLOAD_COLUMNS = 5_000


def collect_payload_keys(events: DataFrame) -> list[str]:
    """Return the distinct payload keys in code-point order."""
    keys = events.select(explode(map_keys("event_data")).alias("field"))
    return _collect_field_names(keys.distinct())


def collect_last_payload_keys(events: DataFrame, limit: int) -> list[str]:
    """Return the last `limit` keys in code-point order, regardless of the total number of keys."""
    keys = events.select(explode(map_keys("event_data")).alias("field")).distinct()
    return _collect_field_names(keys.orderBy(desc("field")).limit(limit))


def build_column_names(keys: Iterable[str]) -> dict[str, str]:
    """Map each key to a snake_case column name, e.g. 'ServiceName' to `data_service_name`.

    Keys whose column names would collide, such as 'name' and 'Name', each get a checksum suffix.
    """

    def to_column_name(key: str) -> str:
        underscored = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", key.replace(".", "_dot_"))
        return "data_" + re.sub(r"[^a-z0-9]+", "_", underscored.lower())

    names = {key: to_column_name(key) for key in keys}
    name_counts = Counter(names.values())
    return {
        key: name if name_counts[name] == 1 else _append_checksum(name, key)
        for key, name in names.items()
    }


def field(key: str) -> Column:
    """Return the payload value for a key, or null if the key or the payload is missing."""
    return col("event_data")[key]


def payload_value_or_empty(key: str) -> Column:
    """Return the payload value for a key, or '' if it is missing."""
    return null_to_empty(field(key))


def payload_columns(
    keys: Sequence[str], value: Callable[[str], Column] = field
) -> list[Column]:
    """Build one column per key, storing the original key in the column metadata."""
    names = build_column_names(keys)
    return [
        value(key).alias(names[key], metadata={"payload_key": key}) for key in names
    ]


def get_key_column_mapping(wide: DataFrame) -> dict[str, str]:
    """Map each payload key to its column name in a table built with `payload_columns`."""
    columns = [column for column in wide.schema if "payload_key" in column.metadata]
    return {column.metadata["payload_key"]: column.name for column in columns}


def align_payload_column_names(wide: DataFrame, stored: DataFrame) -> DataFrame:
    """Rename payload columns so that each key keeps its column name from the stored table."""
    stored_mapping = get_key_column_mapping(stored)
    stored_names = set(stored_mapping.values())
    renames = {
        name: stored_mapping.get(
            key, _append_checksum(name, key) if name in stored_names else name
        )
        for key, name in get_key_column_mapping(wide).items()
    }
    return wide.toDF(*(renames.get(name, name) for name in wide.columns))


def normalise_missing_payload(events: DataFrame) -> DataFrame:
    """Replace missing payload values (null and '-') with ''."""
    normalised = transform_values(
        "event_data", lambda _, v: when(v != "-", v).otherwise("")
    )
    return events.withColumn("event_data", normalised)


def decode_payload_ids(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert the hex IDs under `keys` to decimal strings.

    Empty strings are preserved; other invalid values become null.
    """

    def decode_entry(key: Column, value: Column) -> Column:
        return when(key.isin(*keys) & (value != ""), decode_hex(value)).otherwise(value)

    return events.withColumn("event_data", transform_values("event_data", decode_entry))


def count_missing_fields(events: DataFrame) -> DataFrame:
    """Count the events in which each `field` is absent or null: `n_missing` out of `n_events`."""
    entries = events.select(
        posexplode_outer("event_data").alias("place", "field", "value")
    )
    # Each event is counted under its first key, so that one scan also yields the total.
    counts = stage(
        entries.groupBy("field").agg(
            count("value").alias("n_present"),
            count_if(coalesce("place", lit(0)) == 0).alias("n_first"),
        )
    )
    return (
        counts.filter(col("field").isNotNull())
        .withColumn("n_events", counts.agg(F.sum("n_first")).scalar())
        .select(
            "field", "n_events", (col("n_events") - col("n_present")).alias("n_missing")
        )
    )


def find_dense_keys(events: DataFrame, missing_percent: int) -> list[str]:
    """Return the keys that are missing from less than `missing_percent` percent of the events."""
    is_dense = col("n_missing") * 100 < col("n_events") * missing_percent
    return _collect_field_names(count_missing_fields(events).filter(is_dense))


def decode_hex_fields(events: DataFrame) -> DataFrame:
    """Find the fields whose values are all prefixed hex numbers, and decode those values."""
    value = col("raw_value")
    entries = events.select(
        "event_key", explode("event_data").alias("field", "raw_value")
    )
    populated = entries.filter(has_value(value))
    fields = populated.groupBy("field").agg(
        bool_and(is_prefixed_hex(value)).alias("is_hex")
    )
    return populated.join(stage(fields.filter("is_hex")), "field", "left_semi").select(
        "event_key", "field", value, decode_hex(value).alias("decoded")
    )


def compute_key_drift(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Count the documents containing each key before and after the cutoff, per channel."""
    documents = (
        events.dropna(subset=["log_name", "ts"])
        .select(
            "event_key",
            "log_name",
            (col("ts") < lit(cutoff)).alias("is_before"),
            map_keys("event_data").alias("fields"),
        )
        .distinct()
    )
    # Append a null sentinel field to every document to get the channel totals in the same pass.
    fields = array_append(coalesce("fields", array()), lit(None).cast("string"))
    is_before = col("is_before")
    counts = stage(
        documents.withColumn("field", explode(fields))
        .groupBy("log_name", "field")
        .agg(
            count_if(is_before).alias("n_before"), count_if(~is_before).alias("n_after")
        )
    )
    is_total = col("field").isNull()
    totals = (
        counts.filter(is_total)
        .drop("field")
        .toDF("log_name", "all_before", "all_after")
    )
    drift = when(col("n_before") == 0, "added").when(col("n_after") == 0, "removed")
    return (
        counts.filter(~is_total)
        .join(totals, "log_name")
        .select(
            *counts.columns,
            try_divide("n_before", "all_before").alias("share_before"),
            try_divide("n_after", "all_after").alias("share_after"),
            drift.otherwise("kept").alias("drift"),
        )
    )


def _append_checksum(name: str, key: str) -> str:
    return f"{name}__{zlib.crc32(key.encode()):08x}"


def _collect_field_names(fields: DataFrame) -> list[str]:
    rows = collect_bounded(fields.select("field"), MAX_PAYLOAD_COLUMNS, "payload keys")
    return sorted(row.field for row in rows)
