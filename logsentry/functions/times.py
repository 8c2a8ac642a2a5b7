"""Timestamp parsing, windowing and time ranges, all independent of the session time zone."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta, tzinfo
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    make_dt_interval,
    regexp_extract,
    replace,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400

_DATETIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_MAX_ZONE_OFFSET = timedelta(hours=18)


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a zone offset. Any other input returns null."""
    pattern = rf"^{_DATETIME_PATTERN}(?:\.\d{{1,6}})?(?:Z|[+-]\d\d:\d\d)\z"
    return when(text.rlike(pattern), text.try_cast("timestamp"))


def parse_date_and_time(date: Column, time: Column) -> Column:
    """Parse a `yyyy-MM-dd` date and `HH:mm:ss` time as a UTC timestamp; null if either is invalid."""
    text = concat(date, lit("T"), time, lit("Z"))
    return regexp_extract(text, rf"^{_DATETIME_PATTERN}Z\z", 0).try_cast("timestamp")


def local_to_instant(local_ts: Column, zone: Column | str) -> Column:
    """Convert a `timestamp_ntz` in `zone` (an offset or a region id) to a timestamp."""
    return concat(local_ts.cast("string"), lit(" "), lit(zone)).cast("timestamp")


def add_seconds(ts: Column | str, seconds: int) -> Column:
    """Add a number of seconds to a timestamp."""
    return timestamp_micros(unix_micros(ts) + seconds * MICROS_PER_SECOND)


def window_index(ts: Column | str, seconds: int) -> Column:
    """Return the index of the tumbling window that contains `ts`, counted from the Unix epoch."""
    return floor(unix_seconds(ts) / seconds)


def window_start(ts: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains `ts`."""
    return timestamp_seconds(window_index(ts, seconds) * seconds)


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(window_index(ts, DAY).cast("int"))


def format_utc(ts: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM-ddTHH:mm:ss` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = epoch + make_dt_interval(secs=unix_seconds(ts))
    return replace(utc_ntz.cast("string"), lit(" "), lit("T"))


@dataclass(frozen=True)
class TimeRange:
    """A half-open time interval `[start, end)`. A missing bound leaves that side unbounded.

    Rows with a null timestamp match only if both bounds are missing or `with_undated` is set.
    """

    start: datetime | None = None
    end: datetime | None = None
    with_undated: bool = False

    def __post_init__(self) -> None:
        if any(bound and bound.tzinfo is None for bound in (self.start, self.end)):
            raise ValueError("the bounds of a time range need a time zone")
        if self.start and self.end and self.end < self.start:
            raise ValueError(
                f"the time range ends at {self.end}, before its start {self.start}"
            )

    @classmethod
    def parse(
        cls, start: str | None, end: str | None, zone: str = "UTC"
    ) -> "TimeRange":
        """Parse ISO 8601 bounds. Bounds without an offset are treated as local times in `zone`."""

        def parse_bound(text: str | None) -> datetime | None:
            if text is None:
                return None
            dt = datetime.fromisoformat(text)
            return dt.replace(tzinfo=dt.tzinfo or _parse_time_zone(zone)).astimezone(
                UTC
            )

        return cls(parse_bound(start), parse_bound(end))

    @property
    def admits_undated(self) -> bool:
        """Whether the range includes rows with a null timestamp."""
        return self.with_undated or not (self.start or self.end)

    def contains(self, ts: Column) -> Column:
        """Build a predicate that checks whether `ts` is in the range."""
        predicate = lit(True)
        if self.start:
            predicate &= ts >= lit(self.start)
        if self.end:
            predicate &= ts < lit(self.end)
        return predicate | ts.isNull() if self.with_undated else predicate

    def may_contain(self, text: Column) -> Column:
        """Build a coarse predicate on raw ISO 8601 strings that can be pushed down to Parquet.

        It matches every timestamp in the range, regardless of the zone offset it was written with.
        """
        predicate = lit(True)
        if self.with_undated:
            return predicate
        if self.start:
            predicate &= text >= _format_utc_datetime(self.start - _MAX_ZONE_OFFSET)
        if self.end:
            predicate &= text < _format_utc_datetime(
                self.end + _MAX_ZONE_OFFSET + timedelta(seconds=1)
            )
        return predicate

    def whole_windows(self, seconds: int) -> "TimeRange":
        """Expand the range to the boundaries of the epoch-aligned windows that it overlaps."""

        def align_bound(
            bound: datetime | None, round_fn: Callable[[float], int]
        ) -> datetime | None:
            if bound is None:
                return None
            return datetime.fromtimestamp(
                round_fn(bound.timestamp() / seconds) * seconds, UTC
            )

        return TimeRange(
            align_bound(self.start, math.floor), align_bound(self.end, math.ceil)
        )


ALL_TIME = TimeRange()


def _parse_time_zone(name: str) -> tzinfo:
    return (
        datetime.strptime(name, "%z").tzinfo
        if name.startswith(("+", "-"))
        else ZoneInfo(name)
    )


def _format_utc_datetime(dt: datetime) -> str:
    return dt.astimezone(UTC).replace(tzinfo=None).isoformat(timespec="seconds")
