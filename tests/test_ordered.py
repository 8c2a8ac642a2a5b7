"""Compare skew-safe operators with standard windows and brute-force results on data with a hot key."""

from datetime import timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lag

from logsentry.operators.ordered import (
    ChunkedWindow,
    exact_percentiles,
    with_global_row_number,
)
from logsentry.operators.throttle import assign_cooldown_periods
from tests.support.logs import timestamp_at
from tests.support.results import (
    collect_by_key,
    collect_rows,
    override_session_conf,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def readings(spark):
    rng = Random(2)
    data = [
        (
            i,
            rng.choice("aaaaaabc"),
            rng.randrange(-50, 50),
            rng.choice([None, *range(9)]),
        )
        for i in range(400)
    ]
    return spark.createDataFrame(
        data, "id long, key string, position long, amount long"
    )


@pytest.fixture(scope="module")
def events(spark):
    choice = Random(3).choice
    offsets = range(0, 1_500, 10)
    data = [
        (f"k{i}", choice("aaab"), timestamp_at(choice(offsets)), choice([*"xyz", None]))
        for i in range(300)
    ]
    return spark.createDataFrame(
        data, "event_key string, host string, ts timestamp, who string"
    )


@pytest.mark.parametrize("width", [1, 7, 1_000])
def test_chunked_window_matches_standard_window_at_any_chunk_width(readings, width):
    chunked_window = ChunkedWindow(
        ["key"], ["position", "id"], floor(col("position") / width)
    )
    window = Window.partitionBy("key").orderBy("position", "id")
    amount = col("amount")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    for actual_df, expected_col in [
        (chunked_window.previous(readings, "result"), lag("position").over(window)),
        (
            chunked_window.running_sum(readings, result=amount),
            F.sum(amount).over(window),
        ),
        (
            chunked_window.earlier_max(readings, result=amount),
            F.max(amount).over(preceding_window),
        ),
    ]:
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(
            readings.withColumn("result", expected_col)
        )


def test_previous_ignores_rows_with_null_key_or_position(spark):
    data = [(1, "a", None), (2, "a", 1), (3, None, 2), (4, None, 3), (5, "a", 40)]
    df = spark.createDataFrame(data, "id long, key string, position long")
    chunked_window = ChunkedWindow(
        ["key"], ["position", "id"], floor(col("position") / 10)
    )
    previous_by_id = collect_by_key(
        chunked_window.previous(df, "previous"), "id", "previous"
    )
    assert previous_by_id == {1: None, 2: None, 3: None, 4: None, 5: 1}


def test_global_row_number_follows_sort_order_across_range_partitions(spark, readings):
    with override_session_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        numbered_df = with_global_row_number(
            readings, "number", [desc("position"), "id"]
        )
    sorted_rows = sorted(collect_rows(readings), key=lambda row: (-row[2], row[0]))
    assert collect_by_key(numbered_df, "number", "id") == {
        n: row[0] for n, row in enumerate(sorted_rows, 1)
    }


def test_global_row_number_spreads_duplicate_rows_across_tasks(spark):
    duplicates_df = spark.range(4_000, numPartitions=8).select(
        (col("id") < 0).alias("same")
    )
    with override_session_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        numbered_df = with_global_row_number(duplicates_df, "number", ["same"])
    assert collect_sorted_rows(numbered_df.select("number")) == [
        (n,) for n in range(1, 4_001)
    ]
    assert len(numbered_df.inputFiles()) >= 4


def test_exact_percentiles(readings):
    histogram_df = readings.groupBy("key", "position").count()
    percentiles = collect_by_key(
        exact_percentiles(histogram_df, ["key"], "position", 16, low=1, mid=50, top=100)
    )
    for key, group in groupby(
        collect_sorted_rows(readings.select("key", "position")), lambda row: row[0]
    ):
        values = [value for _, value in group]
        assert percentiles[key] == tuple(
            values[-(-len(values) * p // 100) - 1] for p in (1, 50, 100)
        )


@pytest.mark.parametrize("seconds", [10, 45, 5_000])
def test_cooldown_periods_match_sequential_reference(events, seconds):
    timestamps_df = events.select("host", "ts").distinct()
    expected = []
    starts_by_host = {}
    for host, ts in collect_sorted_rows(timestamps_df):
        period_starts = starts_by_host.setdefault(host, [])
        if not period_starts or ts >= period_starts[-1] + timedelta(seconds=seconds):
            period_starts.append(ts)
        expected.append((host, ts, len(period_starts) - 1))
    assert (
        collect_sorted_rows(assign_cooldown_periods(timestamps_df, ["host"], seconds))
        == expected
    )
