"""Tests for the scan and shuffle behaviour of incremental scoring. All requests are synthetic."""

import re

from logsentry.plans.detection.incremental import BACKFILL_PERIODS, incremental_scoring
from logsentry.sources.channels import WEB
from logsentry.sources.tables import Table
from tests.support import logs
from tests.support.results import collect_by_key


def test_each_run_scans_log_once_without_shuffling_features(
    spark, make_store, monkeypatch, capsys
):
    data_dir = make_store(
        winlogbeat_hits=[
            logs.make_web_request("old", -3),
            logs.make_web_request("new", 4),
        ]
    )
    write_calls = []
    original_write = Table.replace_range
    monkeypatch.setattr(
        Table,
        "replace_range",
        lambda *args: write_calls.append(args) or original_write(*args),
    )
    gaps = collect_by_key(
        incremental_scoring(spark, data_dir), "event_key", "request_gap"
    )
    assert gaps == {"old": -999, "new": 7}

    request_dfs = [df for table, df, _ in write_calls if table.path.endswith(WEB.name)]
    assert len(request_dfs) == len(BACKFILL_PERIODS)
    for df in request_dfs:
        assert {"event_data", "cookie", "terms", "unknown_agent", "class_id"} <= set(
            df.columns
        )
        df.explain("formatted")
        plan = capsys.readouterr().out
        assert len(re.findall(r"ReadSchema: .*_source", plan)) == 1
        shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
        assert shuffle_inputs and not any(
            "cookie" in columns for columns in shuffle_inputs
        )


def test_runs_within_one_call_read_same_input_snapshot(
    spark, feed, output, monkeypatch
):
    feed.deliver(winlogbeat_hits=[logs.make_web_request("old", -3)], filebeat_hits=[])
    pending_hits = [logs.make_web_request("new", 4)]
    original_write = Table.replace_range

    def add_input_file_then_write(table, df, period):
        if table.path.endswith(WEB.name) and pending_hits:
            feed.deliver(winlogbeat_hits=[pending_hits.pop()])
        return original_write(table, df, period)

    def compute_request_gaps(period=None):
        scored_df = incremental_scoring(spark, feed.path, output.root, period)
        return collect_by_key(scored_df, "event_key", "request_gap")

    monkeypatch.setattr(Table, "replace_range", add_input_file_then_write)
    assert compute_request_gaps() == {"old": -999}
    assert compute_request_gaps(BACKFILL_PERIODS[-1]) == {"old": -999, "new": 7}
