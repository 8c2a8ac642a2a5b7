"""Batch and streaming readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from logsentry.functions.times import ALL_TIME, TimeRange, parse_instant
from logsentry.sources.channels import MONITORED_CHANNELS, Channel
from logsentry.sources.files import Folder
from logsentry.sources.schemas import SHIPPERS, TABLE_SCHEMAS
from logsentry.sources.tables import Table, VersionLog


def unnest_source(hits: DataFrame) -> DataFrame:
    """Flatten search hits into events, each with the hit metadata and the document's fields.

    `event_key` is the document id, `ts` its parsed timestamp and `host` the machine that logged it.
    Rows that share an `event_key` are duplicates, so `distinct()` over any projection that includes
    it counts each document once.
    """
    metadata_renames = {"_id": "event_key", "_index": "index_name", "_type": "doc_type"}
    ts = parse_instant(col("_source.@timestamp")).alias("ts")
    host = col("_source.beat.hostname").alias("host")
    return (
        hits.withColumnsRenamed(metadata_renames)
        .select("*", ts, host, "_source.*")
        .drop("_source")
    )


def union_batches(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    for other_df in other_dfs:
        df = df.unionByName(other_df, allowMissingColumns=True)
    return df


class LogStore:
    """A directory that holds each input table as a `<name>.parquet` file or directory.

    A versioned table at `<name>` takes precedence, so one job's output can be another's input.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read an input table, applying its declared schema if it is plain Parquet."""
        versioned_table = Table(self.spark, f"{self.root}/{name}")
        if versioned_table.exists():
            return versioned_table.read()
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.root}/{name}.parquet"
        )

    def stamp(self, name: str) -> object:
        """Return a fingerprint for detecting changes to a small table."""
        path = f"{self.root}/{name}"
        return (
            VersionLog(self.spark, path).latest()
            or Folder(self.spark, f"{path}.parquet").stamp()
        )

    def hits(self, shipper: str) -> DataFrame:
        """Read a shipper's raw hits, as returned by the search service."""
        return self.table(f"{shipper}_hits")

    def events(self, shipper: str, period: TimeRange = ALL_TIME) -> DataFrame:
        """Read a shipper's events within the period, across all channels."""
        events = unnest_source(self.hits(shipper)).withColumn("shipper", lit(shipper))
        return events.filter(
            period.may_contain(col("@timestamp")) & period.contains(col("ts"))
        )

    def channel(self, channel: Channel, period: TimeRange = ALL_TIME) -> DataFrame:
        """Read a channel's events within the period, adding its name as `log_type`."""
        events = self.events(channel.shipper, period).filter(channel.matches())
        return events.withColumn("log_type", lit(channel.name))

    def all_events(self, period: TimeRange = ALL_TIME) -> DataFrame:
        """Read the events of both shippers, with the union of their columns."""
        return union_batches(*(self.events(shipper, period) for shipper in SHIPPERS))

    def monitored_events(self, period: TimeRange = ALL_TIME) -> DataFrame:
        """Read the union of web requests and database log lines, distinguished by `log_type`."""
        return union_batches(
            *(self.channel(channel, period) for channel in MONITORED_CHANNELS)
        )


class LogSnapshot(LogStore):
    """A store that pins each table's file listing on first read, so repeated scans are consistent."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Read an input table, ignoring files added since it was first read."""
        if name not in self._tables:
            self._tables[name] = super().table(name)
        return self._tables[name]


class LogStream(LogStore):
    """A store that streams plain Parquet tables, oldest file first, with file source options."""

    def __init__(self, spark: SparkSession, root: str, **options: int | str) -> None:
        super().__init__(spark, root)
        self.options = options

    def table(self, name: str) -> DataFrame:
        """Stream a table's files as they arrive, including those in atomically added directories."""
        if not Folder(self.spark, f"{self.root}/{name}.parquet").exists():
            raise FileNotFoundError(
                f"there is no {name}.parquet to watch in {self.root}"
            )
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name]).options(
            **self.options
        )
        reader = reader.option("recursiveFileLookup", True)
        # The file stream source rejects a literal path to a single file, but accepts it as a glob.
        return reader.parquet(f"{self.root}/{{{name}}}.parquet")
