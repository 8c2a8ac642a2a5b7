"""Tests for output tables and staged data under reruns, batch replays and write failures."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit

from logsentry.functions.times import TimeRange
from logsentry.sources import scratch, tables
from logsentry.sources.files import Folder
from logsentry.sources.tables import BatchId, Table, VersionLog
from tests.support.logs import timestamp_at
from tests.support.results import collect_by_key, collect_sorted_rows


def get_input_directories(df):
    return {file.rpartition("/")[0] for file in df.inputFiles()}


@pytest.fixture
def pairs(spark):
    return lambda **values: spark.createDataFrame(
        list(values.items()), "key string, value int"
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark, f"{tmp_path}/a table, oddly named", key=["key"], compact_after=3
    )


def test_upserts_replace_by_key_and_are_compacted(table, pairs):
    expected = {}
    for step in range(6):
        changes = {"hot": step, f"new{step}": step, "new0": None}
        table.upsert(pairs(**changes))
        expected |= changes
        assert collect_by_key(table.read()) == expected
    # Six upserts and two compactions were written; only the latest of each is still active.
    assert (
        len(table.superseded_folders()) == 6
        and len(get_input_directories(table.read())) == 2
    )


def test_appends_bound_directory_count_and_fully_compact_idle_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_IDLE_VERSIONS", 5)
    log_table = Table(spark, str(tmp_path), day_of="ts")
    timestamps = [timestamp_at(n * 8_000) for n in range(22)]
    for ts in timestamps:
        log_table.append(spark.range(1).select(lit(ts).alias("ts")))
        assert len(get_input_directories(log_table.read())) <= 9
    assert collect_sorted_rows(log_table.read().select("ts")) == [
        (ts,) for ts in timestamps
    ]
    first_day_df = log_table.read_near(
        spark.range(1).select(lit(timestamp_at(0)).alias("ts"))
    )
    assert first_day_df.count() == 11 and len(get_input_directories(first_day_df)) == 1


def test_replace_range_overwrites_only_matching_rows_and_partitions(spark, tmp_path):
    def make_events(run_id, *offsets):
        rows = [
            (None if seconds is None else timestamp_at(seconds), run_id)
            for seconds in offsets
        ]
        return spark.createDataFrame(rows, "ts timestamp, run int")

    log_table = Table(spark, str(tmp_path), day_of="ts")
    initial_dirs = get_input_directories(
        log_table.replace(make_events(1, None, -1, 0, 10, 19, 20, 86_400))
    )
    replaced_df = log_table.replace_range(
        make_events(2, 11), TimeRange(timestamp_at(10), timestamp_at(20))
    )
    assert collect_by_key(replaced_df, "run", "ts") == {2: timestamp_at(11)}
    assert len(initial_dirs & get_input_directories(log_table.read())) == 3
    log_table.replace_range(
        make_events(3, None), TimeRange(end=timestamp_at(0), with_undated=True)
    )
    run_by_ts = collect_by_key(log_table.read(), "ts", "run")
    assert run_by_ts == {
        None: 3,
        timestamp_at(0): 1,
        timestamp_at(11): 2,
        timestamp_at(20): 1,
        timestamp_at(86_400): 1,
    }


def test_read_requires_only_table_path(spark, table, pairs):
    table.upsert(pairs(a=1))
    table.upsert(pairs(a=2))
    assert collect_by_key(Table(spark, table.path).read()) == {"a": 2}


def test_append_is_idempotent_per_writer_and_batch(spark, tmp_path, pairs):
    log_table = Table(spark, str(tmp_path))
    for batch_id in [
        BatchId("x", 0),
        BatchId("y", 0),
        BatchId("x", 0),
        BatchId("x", 1),
        BatchId("x", 1),
    ]:
        log_table.append(pairs(**{batch_id.writer: batch_id.number}), batch_id)
    assert collect_sorted_rows(log_table.read()) == [("x", 0), ("x", 1), ("y", 0)]


def test_failed_write_is_not_visible_and_can_be_retried(table, pairs, monkeypatch):
    def raise_storage_error(*_):
        raise OSError("storage is away")

    table.upsert(pairs(a=1))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionLog, "publish", raise_storage_error)
        table.upsert(pairs(a=2, b=2), BatchId("x", 0))
    assert collect_by_key(table.read()) == {"a": 1}
    table.upsert(pairs(a=2, b=2), BatchId("x", 0))
    assert collect_by_key(table.read()) == {"a": 2, "b": 2}


def test_replace_preserves_reader_snapshots_and_unrelated_files(table, pairs):
    snapshot_df = table.replace(pairs(a=1))
    unrelated_file = Path(table.path, "notes.txt")
    unrelated_file.write_text("mine")
    assert collect_by_key(table.replace(pairs(b=2))) == {"b": 2}
    assert collect_by_key(snapshot_df) == {"a": 1}
    assert unrelated_file.read_text() == "mine"


def test_files_are_partitioned_by_utc_day(spark, tmp_path):
    events_df = spark.createDataFrame(
        [(timestamp_at(-1),), (timestamp_at(0),), (None,)], "ts timestamp"
    )
    stored_df = Table(spark, str(tmp_path), day_of="ts").replace(events_df)
    day_by_ts = collect_by_key(stored_df, "ts", col("log_day").cast("string"))
    assert day_by_ts == {
        timestamp_at(-1): "2024-06-04",
        timestamp_at(0): "2024-06-05",
        None: None,
    }
    assert list(tmp_path.glob("*/log_day=2024-06-04/*.parquet"))


def test_reading_missing_table_raises_unless_schema_is_given(table):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.read(if_missing="key string").isEmpty()


def test_version_order_is_preserved_past_999(spark, tmp_path):
    version_log = VersionLog(spark, str(tmp_path))
    version_log.publish("0000000999-old-snapshot", {})
    version_log.publish(version_log.draft(), {"newest": True})
    assert [version[:10] for version in version_log.newest_first()] == [
        "0000001000",
        "0000000999",
    ]
    assert version_log.details(version_log.latest()) == {"newest": True}


def test_conflicting_commit_is_rejected(spark, tmp_path):
    version_log = VersionLog(spark, str(tmp_path))
    first_version = version_log.draft()
    conflicting_version = version_log.draft()
    version_log.publish(first_version, {})
    with pytest.raises(RuntimeError, match="another writer"):
        version_log.publish(conflicting_version, {})
    assert list(version_log.newest_first()) == [first_version]


def test_concurrent_commit_after_conflict_check_is_detected(
    spark, tmp_path, monkeypatch
):
    version_log = VersionLog(spark, str(tmp_path))
    original_publish_text = Folder.publish_text
    first_version = version_log.draft()
    conflicting_version = version_log.draft()

    def publish_after_concurrent_commit(folder, name, text):
        original_publish_text(folder, first_version, text)
        return original_publish_text(folder, name, text)

    monkeypatch.setattr(Folder, "publish_text", publish_after_concurrent_commit)
    with pytest.raises(RuntimeError, match="another writer"):
        version_log.publish(conflicting_version, {})
    assert list(version_log.newest_first()) == [first_version]


def test_staged_function_retains_only_its_result(spark, pairs):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    initial_paths = set(checkpoint_dir.iterdir())
    result_df = scratch.staged(lambda: scratch.stage(pairs(a=1)))()
    assert (
        collect_by_key(result_df) == {"a": 1}
        and len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    )
    scratch.release_staged(result_df)
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_staged_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark, pairs):
    def get_staging_dir(staged_df):
        return Path(urlparse(staged_df.inputFiles()[0]).path).parent

    unscoped_dir = get_staging_dir(scratch.stage(pairs(a=1)))
    with scratch.staging_scope():
        scoped_dir = get_staging_dir(scratch.stage(pairs(b=2)))
        assert scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()
    assert unscoped_dir.parent == Path(spark.conf.get(scratch.CHECKPOINT_SETTING))


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(scratch.collect_bounded(spark.range(3), 3, "ids")) == 3
    with pytest.raises(ValueError, match="more than 2 ids"):
        scratch.collect_bounded(spark.range(3), 2, "ids")
