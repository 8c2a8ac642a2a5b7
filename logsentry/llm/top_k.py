"""Exact top-k search by integer inner product.

Queries are partitioned into blocks and candidates into shards, so neither side has to fit in
memory. Each (block, shard) tile is scored by matrix multiplication and keeps the top k candidates
per query. The partial results for each query are then merged with a tree reduction.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from logsentry.llm.batches import segment_ids, segment_positions, unpack_lists

_INT64_INFO = np.iinfo(np.int64)
_MAX_SCORES_PER_BATCH = 1 << 21


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Convert `(vec_id, embedding)` to `(vec_id, vector)`, mapping each x to floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    values = col("embedding").cast("array<double>")
    is_finite = forall(values, lambda x: F.abs(x) < float("inf"))
    return embeddings.filter(col("vec_id").isNotNull() & is_finite).select(
        col("vec_id").cast("long"),
        transform(values, lambda x: floor(x * scale)).alias("vector"),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    tile_components: int = 1 << 21,
    fan_in: int = 32,
) -> DataFrame:
    """Return the top k candidates for each query as `(query_id, rank, vec_id, score)`.

    Both inputs must have the output schema of `quantize`. Each block or shard holds about
    `tile_components` vector components, and each merge combines up to `fan_in` partial results.

    Candidates with the query's own id are excluded. Ties are broken by the smaller id, and if there
    are fewer than k candidates, all are returned. Duplicate candidates are kept; duplicate queries
    are deduplicated. Short and empty vectors are zero-padded. Values that overflow are clamped to
    the int64 range. If either input is empty, the result is empty.
    """
    n_blocks = _estimate_num_partitions(queries, tile_components)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        _estimate_num_partitions(candidates, tile_components),
        ceil(parallelism / n_blocks),
    )

    def hash_partition_id(n_partitions: int) -> Column:
        return pmod(xxhash64("vec_id", "vector"), lit(n_partitions)).cast("int")

    def explode_partition_ids(n_partitions: int) -> Column:
        return explode(sequence(lit(0), lit(n_partitions - 1)))

    query_df = queries.select(
        "vec_id", "vector", xxhash64("vector").alias("variant")
    ).distinct()
    query_df = query_df.select(
        "*",
        hash_partition_id(n_blocks).alias("block"),
        explode_partition_ids(n_shards).alias("shard"),
    )
    # Re-alias the columns to avoid ambiguous references when both cogroup sides share a source.
    candidate_df = candidates.select(
        *(col(name).alias(name) for name in ("vec_id", "vector"))
    )
    candidate_df = candidate_df.select(
        "*",
        explode_partition_ids(n_blocks).alias("block"),
        hash_partition_id(n_shards).alias("shard"),
    )
    hits = (
        query_df.groupBy("block", "shard")
        .cogroup(candidate_df.groupBy("block", "shard"))
        .applyInArrow(
            lambda block, shard: _search_tile(block, shard, k),
            "query_id long, variant long, shard int, vec_id long, score long",
        )
    )
    rank_window = Window.partitionBy("query_id", "variant", "shard").orderBy(
        desc("score"), "vec_id"
    )
    while True:
        hits = hits.withColumn("shard", floor(col("shard") / fan_in))
        hits = hits.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= k
        )
        if (n_shards := ceil(n_shards / fan_in)) == 1:
            return hits.select("query_id", "rank", "vec_id", "score")


def _estimate_num_partitions(vectors: DataFrame, components_per_partition: int) -> int:
    n_rows, max_dim = vectors.agg(count("*"), F.max(size("vector"))).first()
    return max(1, ceil(n_rows * (max_dim or 1) / components_per_partition))


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    hits = [np.empty((3, 0), np.int64)]
    if len(block) and len(shard):
        query_ids = block["vec_id"].to_numpy()
        candidate_ids = shard["vec_id"].to_numpy()
        queries = _to_matrix(block["vector"])
        candidates = _to_matrix(shard["vector"])
        dim = min(queries.shape[1], candidates.shape[1])
        scorer = _ExactInnerProducts(candidates[:, :dim])
        batch_size = max(1, _MAX_SCORES_PER_BATCH // len(candidate_ids))
        for start in range(0, len(queries), batch_size):
            scores = scorer(queries[start : start + batch_size, :dim])
            rows, columns = _select_top_k(
                scores,
                query_ids[start : start + batch_size, None] != candidate_ids,
                candidate_ids,
                k,
            )
            hits.append(
                np.stack([rows + start, candidate_ids[columns], scores[rows, columns]])
            )
    rows, vec_ids, scores = np.concatenate(hits, axis=1)
    query_keys = block.select(["vec_id", "variant", "shard"]).take(rows)
    names = ["query_id", "variant", "shard", "vec_id", "score"]
    return pa.table([*query_keys.columns, vec_ids, scores], names=names)


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values, offsets = unpack_lists(vectors)
    matrix = np.zeros((len(vectors), np.diff(offsets).max()), np.int64)
    matrix[segment_ids(offsets), segment_positions(offsets)] = values
    return matrix


class _ExactInnerProducts:
    """Computes inner products in float64 when the norms guarantee exactness, else in Python ints."""

    def __init__(self, candidates: np.ndarray) -> None:
        self._integers = candidates
        self._floats = candidates.astype(np.float64)
        self._norms = np.linalg.norm(self._floats, axis=1)

    def __call__(self, queries: np.ndarray) -> np.ndarray:
        float_queries = queries.astype(np.float64)
        scores = np.clip(
            float_queries @ self._floats.T, -(2.0**53), 2.0**53
        ).astype(np.int64)
        query_norms = np.linalg.norm(float_queries, axis=1)
        for row in np.flatnonzero(query_norms * self._norms.max() >= 2**52):
            may_lose_precision = query_norms[row] * self._norms >= 2**52
            exact_scores = self._integers[may_lose_precision].astype(object) @ queries[
                row
            ].astype(object)
            scores[row, may_lose_precision] = np.clip(
                exact_scores, _INT64_INFO.min, _INT64_INFO.max
            )
        return scores


def _select_top_k(
    scores: np.ndarray, mask: np.ndarray, candidate_ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top k scores, sorting only those >= the k-th largest."""
    kth = max(scores.shape[1] - k, 0)
    threshold = np.partition(np.where(mask, scores, _INT64_INFO.min), kth, axis=1)[
        :, kth, None
    ]
    rows, columns = np.nonzero(mask & (scores >= threshold))
    order = np.lexsort((candidate_ids[columns], ~scores[rows, columns], rows))
    top_indices = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[top_indices], columns[top_indices]
