"""Versioned output tables that are safe to rewrite after a crash, a replay or a rerun.

Plain Parquet cannot replace rows atomically, so each write goes to a new directory and becomes
visible only once a commit marker references it. Data is never overwritten or deleted: an
interrupted write leaves an uncommitted directory, and readers keep seeing the previous version.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, timedelta
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, max_by, struct
from pyspark.sql.types import StructType

from logsentry.functions.times import HOUR, TimeRange, utc_day, window_index
from logsentry.sources.files import Folder, TemporaryFolder
from logsentry.sources.keys import split_by_candidate_keys
from logsentry.sources.scratch import get_checkpoint_dir

_VERSION_COLUMN = "table_version"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Smaller writes are rounded up to this size, since file open overhead dominates their cost.
_SMALL_WRITE_BYTES = 1 << 20
# A partition with no writes for this many versions is considered idle.
_IDLE_VERSIONS = 64


class PartitionSpec(NamedTuple):
    """The name and expression of a partition column with simple values, such as dates or numbers."""

    name: str
    value: Column

    def gather(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance by it to avoid writing many small files."""
        return df.withColumn(self.name, self.value).hint("rebalance", self.name)


def partition_by_hour(ts_col: str) -> PartitionSpec:
    """Return a spec with one partition per UTC hour."""
    return PartitionSpec("log_hour", window_index(ts_col, HOUR))


class BatchId(NamedTuple):
    """A writer id and its increasing batch number. A table commits each batch at most once."""

    writer: str
    number: int


class VersionLog:
    """The commit log of a table or a saved model. Supports one writer at a time.

    Markers are sharded into directories of 1,000 to keep finding the latest version fast for
    long-running streams.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def newest_first(self) -> Iterator[str]:
        """Yield the committed versions, newest first."""
        for shard in reversed(Folder(self.spark, f"{self.path}/_versions").names()):
            yield from (
                name for name in reversed(self._shelf(shard).names()) if name[0] != "."
            )

    def latest(self) -> str | None:
        """Return the latest committed version, or None if there is none."""
        return next(self.newest_first(), None)

    def draft(self) -> str:
        """Return a unique name for the next version that cannot collide with a failed attempt."""
        return _next_version(self.latest())

    def folder(self, version: str) -> str:
        """Return the path of a version's data directory."""
        return f"{self.path}/{_VERSION_COLUMN}={version}"

    def publish(self, version: str, metadata: dict) -> None:
        """Commit a fully written version. At most one concurrent writer succeeds."""
        number = version_number(version)
        shard = self._shelf(version)
        if number >= version_number(self.draft()):
            rollback = shard.publish_text(version, json.dumps(metadata))
            if [name for name in shard.names() if name[:10] == version[:10]] == [
                version
            ]:
                return
            rollback()
        raise RuntimeError(f"another writer changed {self.path} in the meantime")

    def details(self, version: str) -> dict:
        """Return the metadata committed with a version."""
        return json.loads(self._shelf(version).read_text(version))

    def _shelf(self, version: str) -> Folder:
        return Folder(self.spark, f"{self.path}/_versions/{version[:7]}")


# Maps each partition directory name to its writes as (version, size in bytes), oldest first.
PartitionMap = dict[str, list[tuple[str, int]]]


class _CommitMarker(NamedTuple):
    version: str | None
    schema: StructType
    key: list[str]
    parts: PartitionMap
    batches: dict[str, int]


class Table:
    """A versioned Parquet table in which each write reads and changes only affected partitions.

    With `day_of`, the table is partitioned by `log_day`, the UTC date of that column. With a `key`,
    writes are upserts. A key must be non-null, unique within each write, and always map to the same
    partition.

    A partition's latest writes are compacted once their total size reaches `compact_after` times
    that of the oldest of them, or sooner if the partition is idle. Both the number of directories
    per partition and the write amplification therefore grow logarithmically with partition size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        day_of: str | None = None,
        division: PartitionSpec | None = None,
        compact_after: int = 8,
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.day_of = day_of
        self.division = (
            PartitionSpec("log_day", utc_day(day_of)) if day_of else division
        )
        self.compact_after = compact_after
        self._versions = VersionLog(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._versions.latest() is not None

    def read(self, if_missing: StructType | str | None = None) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the result.

        If the table does not exist, return an empty DataFrame with the schema `if_missing`, or
        raise if no schema is given.
        """
        marker = self._marker()
        if marker.version:
            return self._read(marker, marker.parts)
        if if_missing is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self._no_rows(if_missing)

    def read_near(
        self, df: DataFrame, if_missing: StructType | str | None = None
    ) -> DataFrame:
        """Like `read`, but prune to the partitions that `df` would be written to."""
        marker = self._marker()
        if not marker.version:
            return self.read(if_missing)
        value = coalesce(self.division.value.cast("string"), lit(_NULL_PARTITION))
        affected = (
            df.select(concat(lit(f"{self.division.name}="), value)).distinct().collect()
        )
        return self._read(
            marker, _select_partitions(marker.parts, (name for (name,) in affected))
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows."""
        self._write(df, self._marker()._replace(schema=StructType(), parts={}))
        return self.read()

    def replace_range(self, df: DataFrame, period: TimeRange) -> DataFrame:
        """Overwrite the rows whose `day_of` column is within the period and return the new rows.

        All rows of `df` must be within the period. Columns missing from a period are null there.
        """
        marker = self._marker()
        affected, boundary = _partitions_for_period(period, marker.parts)
        unaffected = {
            part: writes
            for part, writes in marker.parts.items()
            if part not in affected
        }
        new_df = output_df = self._divided(df)
        if boundary:
            is_in_period = period.contains(col(self.day_of)).eqNullSafe(True)
            retained_df = self._read(marker, boundary).filter(~is_in_period)
            output_df = new_df.unionByName(retained_df, allowMissingColumns=True)
        schema = (
            _merge_schemas(new_df.schema, marker.schema)
            if unaffected or boundary
            else new_df.schema
        )
        marker = self._write(
            output_df, marker._replace(schema=schema, parts=unaffected)
        )
        stored_df = self._read(marker, _partitions_for_period(period, marker.parts)[0])
        return stored_df.filter(period.contains(col(self.day_of))).select(
            *new_df.columns
        )

    def append(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Append rows, skipping the write if this batch is already committed."""
        marker = self._marker()
        if batch_id:
            if batch_id.number <= marker.batches.get(batch_id.writer, -1):
                return
            marker.batches[batch_id.writer] = batch_id.number
        marker = self._write(df, marker)
        self._fold(marker, {part: self._due(marker, part) for part in marker.parts})

    def upsert(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Upsert rows by key, skipping the write if this batch is already committed."""
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by")
        self.append(df, batch_id)

    def compact(self) -> None:
        """Compact all partitions that have multiple writes, so that reads need no merge.

        In a keyed table, rows unaffected by any update are copied without a shuffle.
        """
        marker = self._marker()
        to_compact = {
            part: writes for part, writes in marker.parts.items() if len(writes) > 1
        }
        if not (marker.key and to_compact):
            self._fold(marker, to_compact)
            return
        base_df = self._scan(marker, to_compact, slice(1)).select(*marker.schema.names)
        delta_keys = self._scan(marker, to_compact, slice(1, None)).select(*marker.key)
        candidate_df, unchanged_df = split_by_candidate_keys(base_df, delta_keys)
        merged_df = self._updated(candidate_df, marker, to_compact).hint(
            "rebalance", *self._part_columns()
        )
        remaining_parts = marker.parts | {part: [] for part in to_compact}
        self._write(
            unchanged_df.union(merged_df), marker._replace(parts=remaining_parts)
        )

    def superseded_folders(self) -> list[str]:
        """Return the data directories that new reads no longer use, for retention cleanup."""
        committed = list(self._versions.newest_first())
        live = {
            version for writes in self._marker().parts.values() for version, _ in writes
        }
        return [
            self._versions.folder(version)
            for version in committed
            if version not in live
        ]

    def _marker(self) -> _CommitMarker:
        latest = self._versions.latest()
        if latest is None:
            return _CommitMarker(None, StructType(), self.key, {}, {})
        metadata = self._versions.details(latest)
        return _CommitMarker(
            latest, **{**metadata, "schema": StructType.fromJson(metadata["schema"])}
        )

    def _read(self, marker: _CommitMarker, parts: PartitionMap) -> DataFrame:
        columns = marker.schema.names
        max_writes = max(map(len, parts.values()), default=0)
        if not marker.key or max_writes < 2:
            return self._scan(marker, parts, slice(None)).select(*columns)
        return self._updated(self._scan(marker, parts, slice(1)), marker, parts)

    def _updated(
        self, base_df: DataFrame, marker: _CommitMarker, parts: PartitionMap
    ) -> DataFrame:
        """Upsert all later writes into `base_df`, the rows from each partition's oldest write."""
        columns = marker.schema.names
        delta_df = self._scan(marker, parts, slice(1, None))
        if max(map(len, parts.values())) > 2:
            latest_row = max_by(struct(*columns), _VERSION_COLUMN).alias("row")
            delta_df = delta_df.groupBy(*marker.key).agg(latest_row).select("row.*")
        unchanged_df = base_df.join(delta_df, marker.key, "left_anti")
        return unchanged_df.select(*columns).union(delta_df.select(*columns))

    def _scan(
        self, marker: _CommitMarker, parts: PartitionMap, write_slice: slice
    ) -> DataFrame:
        paths = [
            f"{self._versions.folder(version)}/{part}"
            for part, writes in parts.items()
            for version, _ in writes[write_slice]
        ]
        read_schema = StructType(list(marker.schema.fields)).add(
            _VERSION_COLUMN, "string"
        )
        if not paths:
            return self._no_rows(read_schema)
        return (
            self.spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def _no_rows(self, schema: StructType | str) -> DataFrame:
        return self.spark.createDataFrame([], schema).limit(0)

    def _divided(self, df: DataFrame) -> DataFrame:
        return df.withColumn(*self.division) if self.division else df

    def _part_columns(self) -> list[str]:
        return [self.division.name] if self.division else []

    def _write(self, df: DataFrame, base: _CommitMarker) -> _CommitMarker:
        """Write `df` and commit it as a new version on top of the partitions in `base`."""
        df = self._divided(df)
        version = _next_version(base.version)
        parts = dict(base.parts)
        version_dir = self._versions.folder(version)
        df.write.partitionBy(*self._part_columns()).parquet(version_dir)
        written_parts = [
            name for name in Folder(self.spark, version_dir).names() if "=" in name
        ]
        for part in written_parts if self.division else [""]:
            size = max(
                Folder(self.spark, f"{version_dir}/{part}").size(), _SMALL_WRITE_BYTES
            )
            parts[part] = [*parts.get(part, []), (version, size)]
        schema = _merge_schemas(base.schema, df.schema)
        metadata = {"key": self.key, "parts": parts, "batches": base.batches}
        self._versions.publish(version, {"schema": schema.jsonValue(), **metadata})
        return _CommitMarker(version, schema, **metadata)

    def _due(self, marker: _CommitMarker, part: str) -> list[tuple[str, int]]:
        """Return the partition's latest writes that are due for compaction."""
        writes = marker.parts[part]
        is_idle = (
            version_number(marker.version) - version_number(writes[-1][0])
            >= _IDLE_VERSIONS
        )
        size_ratio = 1.25 if is_idle else self.compact_after
        sizes = [size for _, size in writes]
        start_indices = (
            i for i, size in enumerate(sizes) if sum(sizes[i:]) >= size_ratio * size
        )
        return writes[next(start_indices, len(writes)) :]

    def _fold(self, marker: _CommitMarker, to_compact: PartitionMap) -> None:
        to_compact = {
            part: writes for part, writes in to_compact.items() if len(writes) > 1
        }
        if to_compact:
            retained = {
                part: marker.parts[part][: -len(writes)]
                for part, writes in to_compact.items()
            }
            compacted_df = self._read(marker, to_compact).hint(
                "rebalance", *self._part_columns()
            )
            self._write(compacted_df, marker._replace(parts=marker.parts | retained))


class Output:
    """The output directory for a job's tables, models and streaming checkpoints.

    Defaults to a temporary directory under the checkpoint directory, deleted on application exit.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(
            root or TemporaryFolder(spark, get_checkpoint_dir(spark)).path
        ).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of `name` under the output directory."""
        return f"{self.root}/{name}"

    def table(
        self, name: str, key: Sequence[str] = (), **layout: str | PartitionSpec
    ) -> Table:
        """Return the named table, which may not exist yet. Writers specify its key and layout."""
        return Table(self.spark, self.path(name), key, **layout)


def version_number(version: str) -> int:
    """Return the zero-based sequence number of a table or model version."""
    return int(version.partition("-")[0])


def _next_version(version: str | None) -> str:
    return f"{version_number(version) + 1 if version else 0:010d}-{uuid4().hex[:12]}"


def _select_partitions(parts: PartitionMap, names: Iterable[str]) -> PartitionMap:
    return {name: parts[name] for name in names if name in parts}


def _merge_schemas(schema: StructType, other: StructType) -> StructType:
    existing_names = set(schema.names)
    return StructType(
        [*schema, *(field for field in other if field.name not in existing_names)]
    )


def _partitions_for_period(
    period: TimeRange, parts: PartitionMap
) -> tuple[PartitionMap, PartitionMap]:
    """Return the daily partitions that overlap the period, and those in which it starts or ends."""
    bounds = (period.start, period.end and period.end - timedelta(microseconds=1))
    first_day, last_day = (
        bound and bound.astimezone(UTC).timetuple()[:3] for bound in bounds
    )
    values = {part: part.partition("=")[2] for part in parts}
    null_parts = [part for part in parts if values[part] == _NULL_PARTITION]
    days = {
        p: tuple(map(int, v.rsplit("-", 2)))
        for p, v in values.items()
        if p not in null_parts
    }
    affected = [
        part
        for part, day in days.items()
        if (first_day or day) <= day <= (last_day or day)
    ]
    boundary = [part for part in affected if days[part] in (first_day, last_day)]
    return _select_partitions(
        parts, affected + (null_parts if period.admits_undated else [])
    ), _select_partitions(parts, boundary)
