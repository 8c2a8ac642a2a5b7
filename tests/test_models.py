"""Tests for trained models: holdout predictions, persistence and use in detection."""

import random
import string

import numpy as np
import pytest

from logsentry.models import text
from logsentry.models.loading import load_detector
from logsentry.plans.database.forensics import sql_token_meaning
from logsentry.plans.detection import training
from logsentry.plans.web.clients import cluster_clients
from logsentry.sources.channels import DATABASE, WEB
from logsentry.streaming.detection import stream_detection
from tests.support import logs
from tests.support.results import collect_by_key, evaluate_column_function, collect_rows

CUTOFF = training.DEFAULT_CUTOFF.replace(tzinfo=None)
AFTER_CUTOFF = 4 * 86_400


def make_labelled_statement_tables(*statements):
    """Build statement and verdict tables from synthetic `(seconds, sql, label)` tuples."""
    indexed_statements = list(enumerate(statements))
    return {
        "filebeat_hits": [
            logs.make_sql_statement(f"k{i}", seconds, sql)
            for i, (seconds, sql, _) in indexed_statements
        ],
        "verdicts": [
            logs.make_verdict(i, f"k{i}", "DB", label)
            for i, (_, _, label) in indexed_statements
        ],
    }


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory):
    """Train on the sample data and return `(model directory, holdout predictions)` per channel."""
    output_dir = str(tmp_path_factory.mktemp("trained"))
    web_predictions_df = training.train_web_detector(spark, sample_dir, output_dir)
    db_predictions_df = training.train_db_detector(spark, sample_dir, output_dir)
    return {
        WEB: (f"{output_dir}/models/web_detector", web_predictions_df),
        DATABASE: (f"{output_dir}/models/db_detector", db_predictions_df),
    }


def test_streaming_detection_uses_trained_models(spark, trained, make_store):
    data_dir = make_store(
        winlogbeat_hits=[logs.make_web_request("w", 0, query="file=../../etc/passwd")],
        filebeat_hits=[
            logs.make_sql_statement(
                "d", 0, "SELECT price FROM goods WHERE id=5 AND SLEEP(5)--"
            )
        ],
    )
    model_dirs = {
        "web_model_dir": trained[WEB][0],
        "db_model_dir": trained[DATABASE][0],
    }
    status_df = stream_detection(spark, data_dir, **model_dirs)
    assert collect_by_key(status_df, "log_type", "attacks") == {
        "IIS": "traversal",
        "DB": "time_based",
    }


def test_load_detector_rejects_model_for_wrong_log_type(spark, trained, sample_dir):
    with pytest.raises(ValueError, match="a model for DB, not IIS"):
        load_detector(spark, sample_dir, WEB, trained[DATABASE][0])


def test_labels_after_cutoff_do_not_leak_into_training(spark, make_store):
    tables = make_labelled_statement_tables(
        (0, "COMMIT", "clean"), (AFTER_CUTOFF, "DROP TABLE t", "stacked")
    )
    data_dir = make_store(**tables)
    assert collect_rows(training.train_db_detector(spark, data_dir)) == [
        ("k1", "stacked", "clean")
    ]
    assert training.train_sql_text_detector(spark, data_dir).isEmpty()


def test_web_model_trained_on_single_example_predicts_its_label(spark, make_store):
    event_without_payload = logs.make_windows_event(
        "new", AFTER_CUTOFF, 6200, log_name=logs.IIS_CHANNEL
    )
    hits = [logs.make_web_request("old", 0, query=None), event_without_payload]
    verdicts = [
        logs.make_verdict(1, "old", "IIS", "scan"),
        logs.make_verdict(2, "new", "IIS", "clean"),
    ]
    data_dir = make_store(winlogbeat_hits=hits, verdicts=verdicts)
    assert collect_rows(training.train_web_detector(spark, data_dir)) == [
        ("new", "clean", "scan")
    ]


def test_empty_training_set_produces_no_predictions(spark, make_store):
    data_dir = make_store(
        **make_labelled_statement_tables((AFTER_CUTOFF, "COMMIT", "clean"))
    )
    assert training.train_db_detector(spark, data_dir).isEmpty()
    assert training.select_db_detector(spark, data_dir).isEmpty()


def test_clients_with_identical_features_form_one_cluster(spark, make_store):
    data_dir = make_store(
        winlogbeat_hits=[logs.make_web_request(c, 0, client=c) for c in "abc"]
    )
    cluster_by_client = collect_by_key(
        cluster_clients(spark, data_dir), "client_ip", "cluster_id"
    )
    assert cluster_by_client == dict.fromkeys("abc", 0)


def test_word_extraction_drops_numbers_and_timestamps(spark):
    query = "2024-06-05T01:02:03.123456Z SET tmp_28613=12345678, address2=0x6869"
    assert evaluate_column_function(
        spark, text.extract_statement_words, [query, None]
    ) == {
        query: ["SET", "tmp", "address", "0x6869"],
        None: [],
    }
