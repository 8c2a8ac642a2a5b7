"""Tests for the wide Windows event tables, whose schemas depend on the payload keys."""

import pytest

from logsentry.functions.times import TimeRange
from logsentry.operators import payloads
from logsentry.plans.windows import steps, tables
from logsentry.sources.tables import Output
from tests.support.awkward import generate_edge_case_tables
from tests.support.logs import timestamp_at, make_windows_event
from tests.support.results import collect_by_key


def extract_payloads(wide_df):
    """Return each event's non-null payload values, indexed by their original payload keys."""
    column_by_key = payloads.get_key_column_mapping(wide_df)
    return {
        row["event_key"]: {
            key: row[name]
            for key, name in column_by_key.items()
            if row[name] is not None
        }
        for row in wide_df.toArrow().to_pylist()
    }


def get_expected_payloads(log_name_suffix):
    return {
        hit["_id"]: {
            k: v
            for k, v in (hit["_source"]["event_data"] or {}).items()
            if v is not None
        }
        for hit in generate_edge_case_tables()["winlogbeat_hits"]
        if (hit["_source"]["log_name"] or "").endswith(log_name_suffix)
    }


def test_column_names_are_ascii_identifiers_and_unique_ignoring_case():
    keys = [
        "name",
        "Name",
        "Query.Name",
        "QueryName",
        "Query Name",
        "ключ",
        "鍵",
        "",
        "param1",
    ]
    column_by_key = payloads.build_column_names(keys)
    assert len({name.lower() for name in column_by_key.values()}) == len(keys)
    assert all(
        name.isascii() and name.isidentifier() for name in column_by_key.values()
    )
    assert (column_by_key["Query.Name"], column_by_key["param1"]) == (
        "data_query_dot_name",
        "data_param1",
    )


def test_system_table_round_trips_all_payloads(spark, awkward_dir, tmp_path):
    tables.windows_system(spark, awkward_dir, str(tmp_path))
    stored_df = Output(spark, tmp_path).table("system_events").read()
    assert extract_payloads(stored_df) == get_expected_payloads("System")
    assert extract_payloads(
        steps.widen_event_data(spark, awkward_dir)
    ) == get_expected_payloads("System")


def test_security_table_includes_only_payload_keys_in_time_range(
    spark, make_store, tmp_path
):
    hits = [
        make_windows_event(
            "in", 0, 4688, {"ProcessId": "0x10", "SubjectLogonId": "zz", "Other": "-"}
        ),
        make_windows_event("bare", 1, 4688),
        make_windows_event("out", 5, 4688, {"Later": "x"}),
    ]
    data_dir = make_store(winlogbeat_hits=hits)
    tables.windows_security(
        spark, data_dir, str(tmp_path), TimeRange(timestamp_at(0), timestamp_at(5))
    )
    stored_df = Output(spark, tmp_path).table("security_events").read()
    assert "beat_version" not in stored_df.columns
    assert extract_payloads(stored_df) == {
        "in": {"ProcessId": "16", "Other": ""},
        "bare": {"ProcessId": "", "SubjectLogonId": "", "Other": ""},
    }


def test_keeps_only_last_27_columns(spark, make_store):
    payload = {f"param{i}": str(i) for i in range(1, 31)}
    data_dir = make_store(
        winlogbeat_hits=[make_windows_event("k", 0, 1, payload, "Application")]
    )
    expected_payload = {
        key: payload[key]
        for key in payload
        if key not in ("param1", "param10", "param11")
    }
    assert extract_payloads(steps.trailing_columns(spark, data_dir)) == {
        "k": expected_payload
    }
    cells = collect_by_key(
        tables.windows_application(spark, data_dir), "column_name", "cell"
    )
    assert cells == {f"data_{key}": value for key, value in expected_payload.items()}


def test_selects_trailing_columns_from_high_cardinality_keys(spark, make_store):
    payload = {f"k{i:04}": str(i) for i in range(6_000)}
    data_dir = make_store(
        winlogbeat_hits=[make_windows_event("k", 0, 1, payload, "Application")]
    )
    assert len(steps.trailing_columns(spark, data_dir).columns) == 1 + 27
    cells = collect_by_key(
        tables.windows_application(spark, data_dir), "column_no", "cell"
    )
    assert cells == {column_no: str(5_972 + column_no) for column_no in range(1, 28)}


def test_key_to_column_mapping_is_stable_across_incremental_loads(
    spark, make_store, output
):
    event_payloads = {
        "a": {"name": "1"},
        "b": {"Name": "2"},
        "c": {"name": "3", "Name": "4", "New": "5"},
    }
    hits = [
        make_windows_event(key, second, 1, event_payloads[key], "System")
        for second, key in enumerate(event_payloads)
    ]
    data_dir = make_store(winlogbeat_hits=hits)
    for second in range(3):
        tables.windows_system(
            spark,
            data_dir,
            output.root,
            TimeRange(timestamp_at(second), timestamp_at(second + 1)),
        )
    assert extract_payloads(output.table("system_events").read()) == event_payloads


def test_raises_when_payload_keys_exceed_column_limit(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(payloads, "MAX_PAYLOAD_COLUMNS", 3)
    with pytest.raises(ValueError, match="more than 3 payload keys"):
        tables.windows_system(spark, awkward_dir)
