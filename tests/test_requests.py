"""Tests for web request features against hand-computed expected values."""

import pytest

from logsentry.plans.web import requests, steps
from logsentry.sources.logs import LogStore
from logsentry.sources.lookups import load_vocabulary, read_allowlist_file
from tests.support.logs import make_web_request
from tests.support.results import collect_by_key, collect_sorted_rows


def test_request_gap_spans_days_and_is_zero_for_duplicates(spark, make_store):
    hits = [
        make_web_request(key, seconds)
        for key, seconds in zip("abccd", (0, 3, 3, 3, 86_408))
    ]
    data_dir = make_store(
        winlogbeat_hits=[*hits, make_web_request("e", 1, client=None)]
    )
    first_day_gaps = [("a", -999), ("b", 3), ("c", 0), ("c", 0)]
    for job, cross_day_gap in [
        (steps.request_gap, 86_405),
        (steps.request_gap_legacy, 5),
    ]:
        gaps = collect_sorted_rows(
            job(spark, data_dir).select("event_key", "request_gap")
        )
        assert gaps == [*first_day_gaps, ("d", cross_day_gap), ("e", None)]


def test_later_batches_reuse_fitted_port_encoding(spark, make_store, tmp_path):
    def compute_port_flags(*ports):
        hits = [
            make_web_request(str(port), 0, payload={"s-port": port}) for port in ports
        ]
        features_df = requests.web_features(
            spark, make_store(winlogbeat_hits=hits), str(tmp_path)
        )
        return collect_by_key(features_df, "event_key", "port_flags")

    assert compute_port_flags() == {}
    assert compute_port_flags("80", "443", "8080") == {
        "443": "100",
        "80": "010",
        "8080": "001",
    }
    assert compute_port_flags("80", "22", None) == {
        "80": "010",
        "22": "000",
        "None": "000",
    }


def test_multi_word_vocabulary_term_never_matches(spark, make_store):
    terms = ["a", "b", "a b", "", "A"]
    data_dir = make_store(
        winlogbeat_hits=[
            make_web_request("both", 0, query="a b"),
            make_web_request("none", 0, query=None),
        ],
        uri_vocabulary=[{"term_no": i, "term": term} for i, term in enumerate(terms)],
    )
    assert collect_by_key(steps.uri_term_flags(spark, data_dir)) == {
        "both": "11000",
        "none": "00000",
    }


def test_fitted_vocabulary_can_be_loaded_from_log_store(spark, make_store, tmp_path):
    hits = [
        make_web_request(query, 0, query=query)
        for query in ("b=b&b", "c=a", "c=B", "c=B")
    ]
    requests.fit_uri_vocabulary(
        spark, make_store(winlogbeat_hits=hits), str(tmp_path), size=3
    )
    assert load_vocabulary(LogStore(spark, tmp_path)) == ["c", "B", "a"]


@pytest.mark.parametrize("length", [3, 5_000])
def test_allowlist_lookup_does_not_duplicate_rows_at_any_size(
    spark, make_store, length
):
    agents = {
        "last": f"Agent+{length - 1}",
        "twice": "Agent+0",
        "other": "agent+0",
        "none": None,
    }
    data_dir = make_store(
        winlogbeat_hits=[
            make_web_request(key, 0, payload={"csUser-Agent": agent})
            for key, agent in agents.items()
        ],
        agent_allowlist=[{"user_agent": f"Agent {i}"} for i in (0, *range(length))],
    )
    flags = collect_by_key(
        steps.user_agent_flag(spark, data_dir), "event_key", "unknown_agent"
    )
    assert flags == {"last": 0, "twice": 0, "other": 1, "none": 1}


def test_read_allowlist_file_does_not_trim_lines(spark, tmp_path):
    (tmp_path / "agents.txt").write_text("One \n\n \t\nTwo\r\n")
    allowlist_df = read_allowlist_file(spark, str(tmp_path / "agents.txt"))
    assert collect_sorted_rows(allowlist_df) == [("One ",), ("Two",)]
