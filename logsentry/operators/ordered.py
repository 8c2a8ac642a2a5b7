"""Order-dependent calculations that stay parallel under key skew."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    floor,
    get,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from logsentry.functions.text import any_of, collection_literal
from logsentry.functions.times import window_index
from logsentry.operators.columns import with_columns_no_pushdown
from logsentry.sources.scratch import stage

# The time span of one key's rows that a single task sorts. This gives 2,016 chunks per week.
CHUNK_SECONDS = 300
# The chunk width for keys with bursts lasting only minutes. This gives 43,200 chunks per day.
BURST_CHUNK_SECONDS = 2

_CHUNK_COLUMN = "_chunk"
# The number of low bits in which `monotonically_increasing_id` stores a row's partition offset.
_ROW_OFFSET_BITS = 33


def time_chunk(ts: Column | str) -> Column:
    """Return the standard `ChunkedWindow.chunk` expression for time-ordered rows."""
    return window_index(ts, CHUNK_SECONDS)


def burst_chunk(ts: Column | str) -> Column:
    """Return a `ChunkedWindow.chunk` that spreads a burst of a few minutes over many tasks."""
    return window_index(ts, BURST_CHUNK_SECONDS)


class WindowAggregate(NamedTuple):
    """A sum, minimum or maximum of a value over the rows up to, before or after each row."""

    aggregate: Callable[[Column | str], Column]
    value: Column
    reach: Literal["through", "before", "after"] = "through"


@dataclass(frozen=True)
class ChunkedWindow:
    """A skew-resistant window specification, partitioned by `keys` and sorted by `order`.

    A plain window sorts all rows of a key in one task. Here each key is split into chunks, and only
    one row per chunk is shuffled by the key alone. `chunk` must be non-decreasing along `order`;
    its width affects performance but not results.
    """

    keys: Sequence[str]
    order: Sequence[str]
    chunk: Column

    def previous(
        self, df: DataFrame, output_col: str, may_tie: bool = True
    ) -> DataFrame:
        """Add the preceding row's value of the first order column; null for a key's first row.

        Rows with a null in a key or in that column are skipped and also get null. The input is read
        once, and only the first row of each chunk is shuffled by the key alone. If the values are
        unique within each key, `may_tie=False` saves a shuffle.
        """
        # The pushdown barrier also keeps the upstream plan identical for both union branches.
        chunked = with_columns_no_pushdown(df, **{_CHUNK_COLUMN: self.chunk})
        lagged = _lag_with_tie_handling(
            chunked, [*self.keys, _CHUNK_COLUMN], self.order, output_col, may_tie
        )
        cross_chunk_window = Window.partitionBy(*self.keys).orderBy(_CHUNK_COLUMN)
        first_rows = lagged.filter("_is_first").withColumn(
            output_col, lag("_last").over(cross_chunk_window)
        )
        return (
            lagged.filter("not _is_first")
            .unionByName(first_rows)
            .select(*df.columns, output_col)
        )

    def running_sum(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add a running sum per keyword, including the current row. Reads `df` twice."""
        return self.fold(
            df, {name: WindowAggregate(F.sum, value) for name, value in values.items()}
        )

    def earlier_max(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the maximum non-null value over preceding rows, per keyword. Reads `df` twice."""
        return self.fold(
            df,
            {name: WindowAggregate(F.max, v, "before") for name, v in values.items()},
        )

    def segments(
        self, df: DataFrame, output_col: str, opens: Column, closes: Column
    ) -> DataFrame:
        """Add a segment ID that changes at each `opens` row and after each `closes` row."""
        boundary_counts = self.running_sum(
            df, **{output_col: opens.cast("int") + closes.cast("int")}
        )
        return boundary_counts.withColumn(
            output_col, col(output_col) - closes.cast("int")
        )

    def fold(self, df: DataFrame, aggregates: dict[str, WindowAggregate]) -> DataFrame:
        """Add a column for each named window aggregate. Reads `df` twice.

        A temporary seed row sorts first in each chunk and carries the aggregate of the key's
        earlier chunks, or of its later chunks when `reach` is "after".
        """

        def build_window_columns(
            keys: list, order_prefix: list, order: Sequence[str], exclusive: bool
        ) -> dict:
            columns = {}
            for name, (aggregate, _, reach) in aggregates.items():
                sort_columns = map(desc if reach == "after" else asc, order)
                window = Window.partitionBy(*keys).orderBy(*order_prefix, *sort_columns)
                frame_end = -1 if exclusive or reach != "through" else 0
                frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
                columns[name] = aggregate(name).over(frame)
            return columns

        values = {name: spec.value for name, spec in aggregates.items()}
        chunked = df.withColumns(
            {_CHUNK_COLUMN: self.chunk, "_is_row": lit(True), **values}
        )
        seed_rows = (
            chunked.groupBy(*self.keys, _CHUNK_COLUMN)
            .agg(
                *(spec.aggregate(name).alias(name) for name, spec in aggregates.items())
            )
            .withColumns(
                build_window_columns(
                    list(self.keys), [], [_CHUNK_COLUMN], exclusive=True
                )
            )
            .withColumn("_is_row", lit(False))
        )
        return (
            chunked.unionByName(seed_rows, allowMissingColumns=True)
            .withColumns(
                build_window_columns(
                    [*self.keys, _CHUNK_COLUMN],
                    ["_is_row"],
                    self.order,
                    exclusive=False,
                )
            )
            .filter("_is_row")
            .drop(_CHUNK_COLUMN, "_is_row")
        )


def lag_in_group(
    df: DataFrame, output_col: str, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Like `ChunkedWindow.previous`, for groups where the first order column is low-cardinality."""
    return _lag_with_tie_handling(df, keys, order, output_col, may_tie=True).select(
        *df.columns, output_col
    )


def with_global_row_number(
    df: DataFrame,
    output_col: str,
    order: Sequence[Column | str],
    materialise: Callable[[DataFrame], DataFrame] = stage,
) -> DataFrame:
    """Add a global 1-based row number without moving all rows to a single partition.

    The rows are range-partitioned, sorted and stored by `materialise` with a `sort_position` that
    increases along the order but has gaps between partitions. Per-partition row counts then give
    the offsets that make the numbers consecutive.
    """
    # Break ties by input partition ID, so that even many equal rows are spread over partitions.
    sorted_df = df.withColumn("_origin", spark_partition_id()).orderBy(
        *order, "_origin"
    )
    materialised_df = materialise(
        sorted_df.withColumn("sort_position", monotonically_increasing_id()).drop(
            "_origin"
        )
    )
    partition_id = shiftright("sort_position", _ROW_OFFSET_BITS).cast("int")
    row_counts = dict(materialised_df.groupBy(partition_id).count().collect())
    partition_starts = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    partition_start = get(
        collection_literal(list(partition_starts), "array<bigint>"), partition_id
    )
    row_offset = col("sort_position") % (1 << _ROW_OFFSET_BITS)
    return materialised_df.withColumn(output_col, partition_start + row_offset).drop(
        "sort_position"
    )


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bucket_width: int,
    **percentiles: int
) -> DataFrame:
    """Compute exact nearest-rank percentiles of the integer column `value_col` per key.

    Each keyword maps an output column to a percentage. `histogram` has the `count` of rows per
    non-null key and value, and is read twice. Totals per bucket of values identify the bucket that
    contains each percentile, and only those buckets are sorted.
    """
    bucketed = histogram.withColumn("_band", floor(col(value_col) / bucket_width))
    bucket_window = Window.partitionBy(*keys).orderBy("_band")
    buckets = (
        bucketed.groupBy(*keys, "_band")
        .agg(F.sum("count").alias("count"))
        .withColumn("_total", F.sum("count").over(Window.partitionBy(*keys)))
        .withColumn("_through", F.sum("count").over(bucket_window))
        .withColumn("_below", col("_through") - col("count"))
    )

    def reaches_percentile(count_col: str, percent: int) -> Column:
        return col(count_col) * 100 >= col("_total") * percent

    has_percentile = any_of(
        reaches_percentile("_through", p) & ~reaches_percentile("_below", p)
        for p in percentiles.values()
    )
    value_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    candidates = bucketed.join(
        buckets.filter(has_percentile).drop("count"), [*keys, "_band"]
    )
    ranked = candidates.withColumn(
        "_rank", col("_below") + F.sum("count").over(value_window)
    )
    return ranked.groupBy(*keys).agg(
        *(
            F.min(when(reaches_percentile("_rank", percent), col(value_col))).alias(
                name
            )
            for name, percent in percentiles.items()
        )
    )


def _lag_with_tie_handling(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    may_tie: bool,
) -> DataFrame:
    """Add the lagged first order column, an `_is_first` flag and the group's `_last` value.

    Duplicates or bursts can put any number of rows on one value. The result is already known for a
    row that ties with an earlier row from the same input partition, and for a row with a null key
    or value. These rows get a salt in `_aside` that keeps them out of the group's window partition.
    """
    value = col(order[0])
    has_null = any_of(col(column).isNull() for column in (*keys, order[0]))
    tie_window = Window.partitionBy(*keys, value, "_origin").orderBy(*order)
    is_resolved = (
        (has_null | (row_number().over(tie_window) > 1)) if may_tie else has_null
    )
    salted = df.withColumn("_origin", spark_partition_id()).withColumn(
        "_aside", when(is_resolved, xxhash64(value, "_origin"))
    )

    group_window = Window.partitionBy(*keys, "_aside").orderBy(*order)
    full_frame = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_unsalted = col("_aside").isNull()
    lagged_value = col("_lagged")
    # Use a single predicate: Spark would push half of a conjunction below the shuffle, preventing
    # exchange reuse between the first rows and the remaining rows.
    is_first = coalesce("_aside", when(lagged_value.isNotNull(), 0)).isNull()
    return (
        salted.withColumns(
            {
                "_lagged": lag(value).over(group_window),
                "_last": F.max(value).over(full_frame),
            }
        )
        .withColumn(output_col, when(is_unsalted, lagged_value).when(~has_null, value))
        .withColumn("_is_first", is_first)
    )
