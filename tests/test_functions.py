"""Tests for the time, number, text and HTTP column functions. All inputs are synthetic."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import array, lit

from logsentry.functions import http, numbers, text, times
from logsentry.functions.times import TimeRange
from tests.support.logs import timestamp_at
from tests.support.results import evaluate_column_function


def test_parse_instant_requires_valid_iso_timestamp_with_timezone(spark):
    expected = {
        "2024-06-05T00:00:01Z": timestamp_at(1),
        "2024-06-05T05:30:00.25+05:30": timestamp_at(0.25),
        "2024-06-04T20:00:00.000001-04:00": timestamp_at(0.000001),
    }
    invalid_inputs = [
        "2024-06-05T00:00:01",
        "2024-06-05",
        "2023-02-29T00:00:00Z",
        "now",
        "",
        None,
    ]
    expected |= dict.fromkeys(invalid_inputs)
    assert evaluate_column_function(spark, times.parse_instant, expected) == expected


def test_missing_or_invalid_server_time_parses_to_null(spark):
    expected = {
        "00:01:00": timestamp_at(60),
        None: None,
        "": None,
        "0:01:00": None,
        "23:59:60": None,
    }

    def parse_with_fixed_date(time):
        return times.parse_date_and_time(lit("2024-06-05"), time)

    assert evaluate_column_function(spark, parse_with_fixed_date, expected) == expected


def test_window_start_and_day_use_utc_before_and_after_epoch(spark):
    expected = {
        "2024-03-10T02:30:04.999999Z": ["2024-03-10T02:30:00", "2024-03-10"],
        "1969-12-31T23:59:59.5Z": ["1969-12-31T23:59:55", "1969-12-31"],
    }

    def get_window_start_and_day(value):
        ts = times.parse_instant(value)
        day = times.utc_day(ts).cast("string")
        return array(times.format_utc(times.window_start(ts, 5)), day)

    assert (
        evaluate_column_function(spark, get_window_start_and_day, expected) == expected
    )


def test_local_to_instant_handles_daylight_saving_time(spark):
    expected = {
        "2024-06-04 20:00:00": timestamp_at(0),
        "2024-01-04 20:00:00": datetime(2024, 1, 5, 1, tzinfo=UTC),
    }

    def parse_toronto_time(value):
        return times.local_to_instant(value.cast("timestamp_ntz"), "America/Toronto")

    assert evaluate_column_function(spark, parse_toronto_time, expected) == expected


def test_time_range_is_half_open_in_any_timezone(spark):
    period = TimeRange.parse(
        "2024-06-04T20:00", "2024-06-05T01:00:00.5Z", zone="-04:00"
    )
    expected = {
        "2024-06-04T23:59:59.999999Z": False,
        "2024-06-04T06:00:00-18:00": True,
        "2024-06-05T19:00:00.4+18:00": True,
        "2024-06-05T01:00:00.5Z": False,
    }

    def is_in_range(value):
        return period.may_contain(value) & period.contains(times.parse_instant(value))

    assert evaluate_column_function(spark, is_in_range, expected) == expected


def test_time_range_expands_to_window_boundaries():
    assert TimeRange(timestamp_at(4.5), timestamp_at(10.5)).whole_windows(
        5
    ) == TimeRange(timestamp_at(0), timestamp_at(15))
    assert TimeRange(end=timestamp_at(10)).whole_windows(5) == TimeRange(
        end=timestamp_at(10)
    )


@pytest.mark.parametrize(
    "bounds", [(datetime(2024, 6, 5), None), (timestamp_at(1), timestamp_at(0))]
)
def test_time_range_rejects_naive_or_reversed_bounds(bounds):
    with pytest.raises(ValueError):
        TimeRange(*bounds)


def test_hex_ids_are_unsigned(spark):
    expected = {
        "0x3e7": "999",
        "10": "16",
        "0X00Ff": "255",
        "0x" + "f" * 16: str(2**64 - 1),
    }
    expected |= dict.fromkeys(["zz", "1" * 17, "0x", "", " 1", "1\n", "-1", None])
    assert evaluate_column_function(spark, numbers.decode_hex, expected) == expected


@pytest.mark.parametrize(
    ("pattern", "matching", "others"),
    [
        (r"*\a.log", [r"C:\a.log", "\n\\a.log"], ["a.log", r"C:\a_log", r"C:\A.log"]),
        ("?b", ["ab", "😀b"], ["b", "aab"]),
        ("5%_*", ["5%_", "5%_x"], ["55_", "5%x"]),
    ],
)
def test_only_asterisk_and_question_mark_are_wildcards(
    spark, pattern, matching, others
):
    expected = dict.fromkeys(matching, True) | dict.fromkeys(others, False)
    actual = evaluate_column_function(
        spark, lambda value: text.matches_wildcard(value, pattern), expected
    )
    assert actual == expected


def test_user_agent_is_trimmed_before_replacing_plus_with_space(spark):
    expected = {
        "\tDemo/1.0+(X)\u2003 ": "Demo/1.0 (X)",
        "Demo+": "Demo ",
        "a%20b": "a%20b",
    }
    assert (
        evaluate_column_function(spark, http.normalize_user_agent, expected) == expected
    )


def test_http_methods_must_match_exactly(spark):
    expected = {"GET": 0, "DELETE": 0, "HEAD": 1, "get": 1, None: 1}
    assert evaluate_column_function(spark, http.unusual_method, expected) == expected


def test_suspicious_keywords_match_whole_tokens_only(spark):
    expected = {
        "id=1+UNION+x": True,
        "id=1%20UNION": False,
        "scripts": False,
        "../passwd": True,
    }
    assert (
        evaluate_column_function(spark, http.is_suspicious_query, expected) == expected
    )
