"""Tests for the tables written and results returned by ingest jobs. Malformed pages are synthetic."""

from collections import Counter

from logsentry.plans.store import ingest, search
from logsentry.sources.logs import LogStore
from logsentry.sources.schemas import SHIPPERS
from logsentry.sources.tables import Output
from tests.support import logs
from tests.support.results import collect_by_key, collect_rows, collect_sorted_rows


def test_scan_partitions_payloads_by_day_and_quarantines_malformed_pages(
    spark, make_store, tmp_path
):
    body = logs.make_search_response(
        [logs.make_windows_event("k", 0, 4624, {"LogonType": "3", "Empty": None})]
    )
    malformed_pages = {
        2: body[:-1],
        3: None,
        4: body + " trailing",
        5: '{"error": {"hits": []}}',
    }
    data_dir = make_store(
        search_pages=[
            logs.make_search_page(*page)
            for page in {1: body, **malformed_pages}.items()
        ]
    )
    ingest.log_scan(spark, data_dir, str(tmp_path))
    output = Output(spark, tmp_path)
    payloads = collect_by_key(
        output.table("scanned_logs").read(), "event_key", "event_data"
    )
    assert payloads == {"k": [("LogonType", "3"), ("Empty", None)]}
    assert list(tmp_path.glob("scanned_logs/*/log_day=2024-06-05"))
    assert (
        collect_by_key(output.table("scan_quarantine").read(), "page_id", "body")
        == malformed_pages
    )


def test_field_type_mismatch_does_not_drop_hit_or_page(spark, make_store):
    hits = [
        logs.make_windows_event("odd", 0, "many", "no map"),
        logs.make_windows_event("plain", 0, 1, {"n": 5}),
    ]
    scanned_df = ingest.log_scan(
        spark,
        make_store(
            search_pages=[logs.make_search_page(1, logs.make_search_response(hits))]
        ),
    )
    actual = collect_by_key(
        scanned_df, "event_key", "host", "event_id", "n_payload_keys"
    )
    assert actual == {"odd": ("a", None, 0), "plain": ("a", 1, 1)}


def test_scan_reads_response_files_with_custom_index_and_doc_type(
    spark, empty_dir, tmp_path
):
    matching_hit = logs.line("note", 0, "é\n") | {"_index": "audit-1", "_type": "note"}
    body = logs.make_search_response([logs.line("doc", 0, ""), matching_hit], indent=2)
    (tmp_path / "scan").mkdir()
    (tmp_path / "scan/0.json").write_text(body)
    scanned_df = ingest.log_scan(
        spark,
        empty_dir,
        index_patterns=["audit-?"],
        doc_type="note",
        response_dir=str(tmp_path),
    )
    assert collect_by_key(scanned_df, "event_key", "hit_no", "message") == {
        "note": (1, "é\n")
    }


def test_scan_completeness_ignores_totals_from_malformed_pages(spark, make_store):
    valid_body = logs.make_search_response([logs.line("k", 0, "")])
    data_dir = make_store(
        search_pages=[
            logs.make_search_page(1, valid_body),
            logs.make_search_page(2, '{"hits": {"total": 9}}'),
        ]
    )
    assert collect_rows(ingest.scan_completeness(spark, data_dir)) == [
        (1, 2, 1, 1, 1, 1, True)
    ]


def test_merge_replaces_entire_stored_document(spark, make_store, tmp_path):
    stored_hits = [
        logs.make_windows_event("k", 0, 1, {"old": "x"}),
        logs.make_windows_event("K", 0, 1, {"other": "x"}),
    ]
    body = logs.make_search_response([logs.make_windows_event("k", 0, 1, {"new": "y"})])
    data_dir = make_store(
        winlogbeat_hits=stored_hits, search_pages=[logs.make_search_page(1, body)]
    )
    ingest.log_store_merge(spark, data_dir, str(tmp_path))
    documents_df = Output(spark, tmp_path).table("documents").read()
    payloads = collect_by_key(documents_df, "event_key", "event_data")
    assert payloads == {"k": [("new", "y")], "K": [("other", "x")]}


def test_every_hit_is_stored_unchanged_as_valid_or_quarantined(
    spark, awkward_dir, tmp_path
):
    problems_df = ingest.log_validation(spark, awkward_dir, str(tmp_path))
    output = Output(spark, tmp_path)
    for shipper in SHIPPERS:
        quarantined_df = output.table(f"quarantine/{shipper}_hits").read()
        valid_df = LogStore(spark, output.path("valid")).hits(shipper)
        stored_rows = collect_rows(valid_df) + collect_rows(
            quarantined_df.drop("problems")
        )
        original_rows = collect_rows(LogStore(spark, awkward_dir).hits(shipper))
        assert Counter(map(repr, stored_rows)) == Counter(map(repr, original_rows))
        reported_keys_df = problems_df.filter(problems_df.shipper == shipper).select(
            "event_key"
        )
        assert set(collect_rows(quarantined_df.select("_id"))) == set(
            collect_rows(reported_keys_df)
        )


def test_stored_timeline_preserves_all_fields_and_sort_order(
    spark, awkward_dir, tmp_path
):
    timeline_df = search.event_timeline(spark, awkward_dir, str(tmp_path))
    stored_df = Output(spark, tmp_path).table("timeline").read()
    assert {"event_data", "message", "beat", "level", "indexed_at"} <= set(
        stored_df.columns
    )
    stored_rows = collect_sorted_rows(stored_df.select("sort_position", "event_key"))
    assert [key for _, key in stored_rows] == [
        row[2] for row in collect_sorted_rows(timeline_df)
    ]
