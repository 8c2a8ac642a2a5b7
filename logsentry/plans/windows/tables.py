"""Jobs that flatten Windows events into wide tables and profile their payload fields."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, lit

from logsentry.functions.times import ALL_TIME, TimeRange
from logsentry.operators import payloads
from logsentry.operators.columns import unpivot_columns
from logsentry.operators.ordered import with_global_row_number
from logsentry.operators.windows_tables import (
    APPLICATION_LEADING_COLUMNS,
    EVENT_COLUMNS,
    build_application_table,
    build_security_table,
    build_system_table,
)
from logsentry.sources.channels import APPLICATION, SECURITY, SYSTEM
from logsentry.sources.logs import LogStore
from logsentry.sources.schemas import WINLOGBEAT
from logsentry.sources.scratch import stage
from logsentry.sources.tables import Output

# The payload columns of the stored tables depend on the data. These mappings define the payload
# keys that the jobs return and their fixed output column names.
SYSTEM_FIELDS = {
    "param1": "data_param1",
    "param2": "data_param2",
    "ServiceName": "data_service_name",
    "Start Type": "data_start_type",
    "Query.Name": "data_query_dot_name",
    "name": "data_name_lower",
    "Name": "data_name_upper",
}
SECURITY_FIELDS = {
    "ProcessId": "data_process_id",
    "SubjectLogonId": "data_subject_logon_id",
    "HandleId": "data_handle_id",
    "ProcessName": "data_process_name",
    "Service": "data_service",
    "PrivilegeList": "data_privilege_list",
}
# Security fields that are kept regardless of sparsity.
REQUIRED_FIELDS = ("Service", "ProcessName", "PrivilegeList", "HandleId")

DEFAULT_DRIFT_CUTOFF = datetime(2024, 6, 7, tzinfo=UTC)


def windows_system(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: TimeRange = ALL_TIME,
) -> DataFrame:
    """Write System events as a wide table with hit, source, shipper and payload fields."""
    wide = build_system_table(LogStore(spark, data_dir).channel(SYSTEM, period))
    stored = _write_wide_table(Output(spark, output_dir), "system_events", period, wide)
    payload_cols = _fixed_payload_columns(stored, SYSTEM_FIELDS, unseen=None)
    beat_cols = ["beat_name", "beat_hostname", "beat_version"]
    return stored.select(*EVENT_COLUMNS, *beat_cols, *payload_cols, "n_values")


def windows_security(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: TimeRange = ALL_TIME,
) -> DataFrame:
    """Write Security events as a wide table, with '-' and null set to '' and hex IDs decoded."""
    wide = build_security_table(LogStore(spark, data_dir).channel(SECURITY, period))
    stored = _write_wide_table(
        Output(spark, output_dir), "security_events", period, wide
    )
    payload_cols = _fixed_payload_columns(stored, SECURITY_FIELDS, unseen="")
    return stored.select(
        *EVENT_COLUMNS, "beat_name", "beat_hostname", *payload_cols, "n_values"
    )


def windows_application(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: TimeRange = ALL_TIME,
) -> DataFrame:
    """Write Application events, newest first, with their last 27 columns; return them unpivoted."""
    # Collecting the keys and sorting take three passes, so materialise this small channel first.
    wide = build_application_table(
        stage(LogStore(spark, data_dir).channel(APPLICATION, period))
    )
    write_table = partial(
        _write_wide_table, Output(spark, output_dir), "application_events", period
    )
    stored = with_global_row_number(
        wide, "row_no", [desc_nulls_last("ts"), "event_key"], write_table
    )
    aliases = {
        name: f"data_{key}"
        for key, name in payloads.get_key_column_mapping(stored).items()
    }
    trailing_cols = stored.columns[len(APPLICATION_LEADING_COLUMNS) : len(wide.columns)]
    value_cols = {aliases.get(name, name): col(name) for name in trailing_cols}
    return unpivot_columns(stored, ["row_no", *APPLICATION_LEADING_COLUMNS], value_cols)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of Security events missing each payload field, ranked lowest first."""
    counts = payloads.count_missing_fields(LogStore(spark, data_dir).channel(SECURITY))
    missing_share = (col("n_missing") / col("n_events")).alias("missing_share")
    ranked = with_global_row_number(counts, "field_no", ["n_missing", "field"])
    return ranked.select(
        "field", "n_missing", missing_share, col("field_no").cast("int")
    )


def prune_sparse_fields(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    missing_percent: int = 90,
) -> DataFrame:
    """Write Security events with only their dense and required fields; return them unpivoted."""
    events = LogStore(spark, data_dir).channel(SECURITY)
    id_cols = ["event_key", "ts", "event_id"]
    keys = sorted(
        {*payloads.find_dense_keys(events, missing_percent), *REQUIRED_FIELDS}
    )
    payload_cols = payloads.payload_columns(keys, payloads.payload_value_or_empty)
    pruned = payloads.normalise_missing_payload(events).select(*id_cols, *payload_cols)
    stored = (
        Output(spark, output_dir).table("security_fields", day_of="ts").replace(pruned)
    )
    value_cols = {
        key: col(name) for key, name in payloads.get_key_column_mapping(stored).items()
    }
    return unpivot_columns(stored, id_cols, value_cols).select(
        *id_cols, col("column_name").alias("field"), "cell"
    )


def detect_hex_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the Security fields that contain only hex numbers, and decode their values."""
    return payloads.decode_hex_fields(LogStore(spark, data_dir).channel(SECURITY))


def payload_key_drift(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_DRIFT_CUTOFF
) -> DataFrame:
    """Detect schema drift in the wide tables: payload fields added or removed at the cutoff."""
    return payloads.compute_key_drift(
        LogStore(spark, data_dir).events(WINLOGBEAT), cutoff
    )


def _write_wide_table(
    output: Output, name: str, period: TimeRange, wide: DataFrame
) -> DataFrame:
    table = output.table(name, day_of="ts")
    if table.exists():
        wide = payloads.align_payload_column_names(wide, table.read())
    return table.replace_range(wide, period)


def _fixed_payload_columns(
    wide: DataFrame, aliases: dict[str, str], unseen: str | None
) -> list[Column]:
    key_to_col = payloads.get_key_column_mapping(wide)
    return [
        (
            col(key_to_col[key]) if key in key_to_col else lit(unseen).cast("string")
        ).alias(name)
        for key, name in aliases.items()
    ]
