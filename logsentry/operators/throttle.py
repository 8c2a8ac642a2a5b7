"""Throttle events to one per cooldown period."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, timestamp_micros, unix_micros

from logsentry.functions.times import MICROS_PER_SECOND


def assign_cooldown_periods(
    df: DataFrame, keys: Sequence[str], cooldown_seconds: int
) -> DataFrame:
    """Add `wait_no`, the zero-based index of each row's cooldown period within its key.

    Rows must be unique by `keys` and `ts`. The first row starts a period, and the first row at
    least `cooldown_seconds` after that start begins the next. Each key is processed in one pass
    that skips from one period start to the next, so this is intended for bounded batches already
    aggregated by timestamp.
    """
    cooldown_micros = max(cooldown_seconds * MICROS_PER_SECOND, 1)

    def assign_periods(group: pa.Table) -> pa.Table:
        group = group.sort_by("ts")
        ts_micros = group["ts"].to_numpy()
        start_flags = np.zeros(len(group), np.int64)
        index = 0
        while index < len(group):
            start_flags[index] = 1
            index = np.searchsorted(ts_micros, ts_micros[index] + cooldown_micros)
        return group.append_column("wait_no", pa.array(start_flags.cumsum() - 1))

    micros_df = df.withColumn("ts", unix_micros("ts"))
    schema = micros_df.withColumn("wait_no", lit(None).cast("long")).schema
    periods_df = micros_df.groupBy(*keys).applyInArrow(assign_periods, schema)
    return periods_df.withColumn("ts", timestamp_micros("ts"))
