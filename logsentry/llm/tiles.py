"""Exact Jaccard verification within the tiles built by `linking.CandidateVerifier`."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, size, when

from logsentry.llm import batches
from logsentry.llm.linking import meets_jaccard_threshold
from logsentry.sources.scratch import release_staged, stage

_SHINGLES_PER_MATMUL = 4096


def find_edges_by_join(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return `(node, neighbour)` edges that preserve connectivity, using only built-in functions.

    The tiles are staged because they are read four times. Otherwise a single plan would contain
    four copies of the upstream joins, and launching all their scans at once uses a lot of memory.
    """
    n_left = size("elements").cast("long")
    n_right = size("others")
    size_sum = col("size") + col("other_size")
    is_canonical_pair = ~col("is_mirrored") | (col("node") < col("neighbour"))
    is_candidate = is_canonical_pair & meets_jaccard_threshold(
        F.abs(n_left - n_right), size_sum, threshold
    )
    distance = n_left + n_right - 2 * size(array_intersect("elements", "others"))
    is_edge = when(is_candidate, meets_jaccard_threshold(distance, size_sum, threshold))

    def join_within_tiles(tile_rows: DataFrame, how: str) -> DataFrame:
        left = tile_rows.filter("is_left").select(
            "tile", "node", "size", "elements", "right_pivot"
        )
        right = tile_rows.filter("is_right").select(
            "tile", "node", "size", "elements", "is_left"
        )
        right = right.toDF(
            "other_tile", "neighbour", "other_size", "others", "is_mirrored"
        )
        return left.join(
            right.hint("merge"), (col("tile") == col("other_tile")) & is_edge, how
        )

    tiles = stage(tiles)
    # If the right side is already connected, one edge into it is enough, so use a semi join.
    is_connected = col("right_pivot").isNotNull()
    pivot_edges = join_within_tiles(tiles.filter(is_connected), "left_semi").select(
        "node", "right_pivot"
    )
    node_edges = join_within_tiles(tiles.filter(~is_connected), "inner").select(
        "node", "neighbour"
    )
    edges = stage(node_edges).union(stage(pivot_edges))
    release_staged(tiles)
    return edges


def find_spanning_edges(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return at most one `(node, neighbour)` edge per tile row, preserving connectivity."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        left, right, _ = _compute_tile_edges(tile, threshold)
        roots = np.arange(len(tile))
        while (roots[left] != roots[right]).any():
            min_roots = np.minimum(roots[left], roots[right])
            np.minimum.at(roots, left, min_roots)
            np.minimum.at(roots, right, min_roots)
            roots = roots[roots]
        edges = pa.table({"node": tile["node"], "neighbour": tile["node"].take(roots)})
        return edges.filter(roots != np.arange(len(tile)))

    return tiles.groupBy("tile").applyInArrow(
        build_spanning_forest, "node long, neighbour long"
    )


def find_scored_edges(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all edges that meet the threshold as `(node, neighbour, jaccard)`."""

    def score_tile(tile: pa.Table) -> pa.Table:
        nodes, (left, right, jaccard) = tile["node"], _compute_tile_edges(
            tile, threshold
        )
        columns = [nodes.take(left), nodes.take(right), jaccard]
        return pa.table(columns, ["node", "neighbour", "jaccard"])

    return tiles.groupBy("tile").applyInArrow(
        score_tile, "node long, neighbour long, jaccard double"
    )


def _compute_tile_edges(
    tile: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and Jaccard similarity of a tile's edges, via incidence matrix products."""
    shingles, offsets = batches.unpack_lists(tile["elements"])
    is_left = tile["is_left"].to_numpy()
    is_right = tile["is_right"].to_numpy()
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(is_right)
    _, shingle_ids, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[shingle_ids]
    rows = batches.segment_ids(offsets)[is_shared]
    chunk_ids, columns = np.divmod(
        np.cumsum(counts > 1)[shingle_ids[is_shared]], _SHINGLES_PER_MATMUL
    )
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for chunk_id in batches.distinct(chunk_ids):
        in_chunk = chunk_ids == chunk_id
        incidence = np.zeros((len(tile), columns[in_chunk].max() + 1), np.float32)
        incidence[rows[in_chunk], columns[in_chunk]] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    n_elements = np.diff(offsets)
    sizes = tile["size"].to_numpy()
    distances = n_elements[left, None] + n_elements[right] - 2 * overlaps
    size_sums = sizes[left, None] + sizes[right]
    is_canonical_pair = ~is_left[right] | (left[:, None] < right)
    i, j = np.nonzero(
        is_canonical_pair & meets_jaccard_threshold(distances, size_sums, threshold)
    )
    return (
        left[i],
        right[j],
        (size_sums - distances)[i, j] / (size_sums + distances)[i, j],
    )
