"""Approximate distinct counts, quantiles and frequent items using fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    timestamp_seconds,
)

from logsentry.functions.text import null_to_empty, tokens
from logsentry.functions.times import HOUR, TimeRange, window_index, window_start
from logsentry.operators.clients import nullable_request_gap

# 2^14 registers: 8 kB per sketch and a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error is at most 1/2,000.
_QUANTILE_ACCURACY = 2_000
# Token sketches are first merged into this many groups, so that no single task merges them all.
_MERGE_GROUPS = 256


def build_hourly_client_sketches(requests: DataFrame) -> DataFrame:
    """Compute the exact `n_requests` and a HyperLogLog sketch of IPs, `clients`, per hour."""
    # The sketch ignores empty strings, so every address gets a prefix.
    prefixed_ip = concat(lit("@"), "client_ip")
    return (
        requests.filter(col("ts").isNotNull())
        .groupBy(window_start("ts", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("n_requests"),
            hll_sketch_agg(prefixed_ip, _HLL_BITS).alias("clients"),
        )
    )


def estimate_clients_in_period(sketches: DataFrame, period: TimeRange) -> DataFrame:
    """Return one row with `n_clients`, estimated from the sketched hours starting in the period."""
    period_sketches = sketches.filter(period.contains(col("hour_start")))
    return period_sketches.agg(_estimate_distinct_clients().alias("n_clients"))


def estimate_rolling_clients(sketches: DataFrame, window_hours: int = 24) -> DataFrame:
    """Estimate hourly and rolling distinct client counts for each sketched hour.

    `hour_clients` covers that hour; `day_clients` covers the `window_hours` up to and including it.
    """
    hour_index = window_index("hour_start", HOUR)
    rolling_counts = (
        sketches.select(
            "clients",
            explode(sequence(hour_index, hour_index + window_hours - 1)).alias("hour"),
        )
        .groupBy(timestamp_seconds(col("hour") * HOUR).alias("hour_start"))
        .agg(_estimate_distinct_clients().alias("day_clients"))
    )
    hour_clients = hll_sketch_estimate("clients").alias("hour_clients")
    return sketches.select("hour_start", "n_requests", hour_clients).join(
        rolling_counts, "hour_start"
    )


def estimate_request_quantiles(
    requests: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the request gap and of both byte counts per server port."""
    features = {
        "request_gap": nullable_request_gap(),
        "request_bytes": col("request_bytes").cast("double"),
        "response_bytes": col("response_bytes").cast("double"),
    }
    probabilities = [percent / 100 for percent in percentiles]
    summaries = [
        struct(
            lit(name).alias("feature"),
            count(value).alias("n_values"),
            percentile_approx(value, probabilities, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        for name, value in features.items()
    ]
    return (
        requests.groupBy(null_to_empty("server_port").alias("server_port"))
        .agg(array(*summaries).alias("summaries"))
        .select("server_port", inline("summaries"))
        .select("*", posexplode("estimates").alias("place", "estimate"))
        .withColumn("pct", get(lit(list(percentiles)), "place"))
        .select("server_port", "feature", "pct", "n_values", "estimate")
    )


def find_frequent_tokens(
    df: DataFrame, text_col: str, min_support: float = 0.002
) -> DataFrame:
    """Find all tokens with a relative frequency of at least `min_support`, and none below half that.

    A single pass builds a frequent-items sketch whose error is under a quarter of `min_support`.
    """
    # The error of a sketch that tracks k items is at most 2.7 / k of the total count.
    max_items_tracked = lit(int(16 / min_support))
    merge_group = (spark_partition_id() % _MERGE_GROUPS).alias("group")
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("token"), max_items_tracked
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("summary"), max_items_tracked
    )
    top_tokens = call_function(
        "approx_top_k_estimate", col("summary"), lit(int(2 / min_support))
    )
    return (
        df.select(merge_group, tokens(text_col).alias("tokens"))
        .select("group", explode("tokens").alias("token"))
        .groupBy("group")
        .agg(partial_sketch.alias("summary"), count("*").alias("n_total"))
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("summary"), F.sum("n_total").alias("n_total"))
        .select(inline(top_tokens), "n_total")
        .toDF("token", "estimate", "n_total")
        .filter(col("estimate") >= col("n_total") * min_support * 0.75)
    )


def _estimate_distinct_clients() -> Column:
    return hll_sketch_estimate(hll_union_agg("clients"))
