"""Flatten Windows events into wide tables with one column per payload key.

Payload keys are inferred from the data unless provided. With explicit keys every transformation is
stateless, so the tables can also be built from streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    array_size,
    coalesce,
    col,
    lit,
    map_contains_key,
    map_values,
    when,
)

from logsentry.functions.text import null_to_empty
from logsentry.operators.columns import select_trailing_columns
from logsentry.operators.payloads import (
    normalise_missing_payload,
    payload_value_or_empty,
    decode_payload_ids,
    collect_last_payload_keys,
    payload_columns,
    collect_payload_keys,
)

# Security payload fields that are decoded from hex.
HEX_ID_KEYS = ("ProcessId", "SubjectLogonId")
# Leading columns of the Application table, and the number of trailing columns to keep.
APPLICATION_LEADING_COLUMNS = ("event_key", "ts", "process_id")
APPLICATION_WIDTH = 27

EVENT_COLUMNS = (
    "event_key",
    "ts",
    "index_name",
    "doc_type",
    "log_name",
    "event_id",
    "process_id",
)
DETAIL_COLUMNS = ("record_number", "level", "indexed_at")


def beat_columns(events: DataFrame, without: Sequence[str] = ()) -> list[Column]:
    """Flatten the shipper's `beat` struct into columns such as `beat_name` and `beat_hostname`."""
    field_names = [
        name for name in events.schema["beat"].dataType.names if name not in without
    ]
    return [col("beat")[name].alias(f"beat_{name}") for name in field_names]


def build_system_table(
    events: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Flatten hit, source, shipper and payload fields into columns, preserving the raw values."""
    keys = collect_payload_keys(events) if keys is None else keys
    return events.select(
        *EVENT_COLUMNS,
        *DETAIL_COLUMNS,
        *beat_columns(events),
        _array_size_or_zero(array_compact(map_values("event_data"))).alias("n_values"),
        *payload_columns(keys),
    )


def build_security_table(
    events: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Like `build_system_table`, but with '' for missing text, decimal ids and no shipper version.

    An id that is not valid hex becomes null, which distinguishes it from a missing id.
    """
    keys = collect_payload_keys(events) if keys is None else keys
    cleaned = decode_payload_ids(normalise_missing_payload(events), HEX_ID_KEYS)
    payload = col("event_data")
    non_empty_values = array_remove(array_compact(map_values(payload)), "")

    def get_payload_value(key: str) -> Column:
        if key in HEX_ID_KEYS:
            return when(map_contains_key(payload, key), payload[key]).otherwise("")
        return payload_value_or_empty(key)

    return cleaned.select(
        *EVENT_COLUMNS,
        *DETAIL_COLUMNS,
        *beat_columns(events, without=["version"]),
        _array_size_or_zero(non_empty_values).alias("n_values"),
        *payload_columns(keys, get_payload_value),
    ).fillna("", subset=["beat_name", "beat_hostname"])


def build_application_table(
    events: DataFrame, keys: Sequence[str] | None = None, width: int = APPLICATION_WIDTH
) -> DataFrame:
    """Select APPLICATION_LEADING_COLUMNS and the last `width` source and payload columns.

    Source and payload values are returned as strings, with nulls replaced by ''.
    """
    keys = collect_last_payload_keys(events, width) if keys is None else keys
    source_columns = [
        null_to_empty(col(name).cast("string")).alias(name)
        for name in ("log_name", "event_id", "record_number", "level")
    ]
    flattened = events.select(
        *APPLICATION_LEADING_COLUMNS,
        *source_columns,
        *payload_columns(keys, payload_value_or_empty),
    )
    return select_trailing_columns(flattened, APPLICATION_LEADING_COLUMNS, width)


def _array_size_or_zero(values: Column) -> Column:
    return coalesce(array_size(values), lit(0))
