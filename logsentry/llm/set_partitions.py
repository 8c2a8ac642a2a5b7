"""Shingle sets and partition-based signatures for set similarity joins.

Sets x and y with Jaccard similarity at least t have a symmetric difference of at most
(1 - t) / (1 + t) * (|x| + |y|) elements. If the shingle universe is partitioned into more segments
than that, the sets match exactly on at least one segment (Deng, Li, Wen and Feng, 2015). The number
of segments needed depends on set size, so sizes are grouped into bands, and each pair is compared
in the band of its smaller set.
"""

from fractions import Fraction
from math import floor
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from logsentry.llm import batches

# Wider bands replicate fewer sets into a second band, but over-partition their smallest sets.
_BAND_RATIO = Fraction(7, 5)


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, concatenated, with offsets."""
    words = batches.split_words(texts)
    hashes = batches.hash_ngrams(
        batches.hash_words(words.values), words.bounds, shingle_words
    )
    n_words = np.diff(words.bounds)
    stops = words.bounds[:-1] + np.maximum(n_words - shingle_words + 1, n_words > 0)
    sets = [
        batches.distinct(hashes[start:stop]) for start, stop in zip(words.bounds, stops)
    ]
    return np.concatenate(sets), batches.lengths_to_offsets(
        [len(shingles) for shingles in sets]
    )


class BandAssignments(NamedTuple):
    """Per assignment: the set index, the band, and whether it is the set's home band or the one below."""

    owner: np.ndarray
    band: np.ndarray
    is_home: np.ndarray


class SegmentSignatures(NamedTuple):
    """Segment signatures, each band assignment's offsets into them, and each element's segment."""

    signatures: np.ndarray
    bounds: np.ndarray
    elements: np.ndarray
    segment_of: np.ndarray


class Partitioning:
    """Size bands for a Jaccard threshold, and each band's partition of the shingle universe."""

    def __init__(self, threshold: Fraction) -> None:
        self._above = threshold.numerator
        self._below = threshold.denominator
        ratio = max(_BAND_RATIO, 1 / threshold)
        max_sizes = [1]
        while max_sizes[-1] < 1 << 31:
            max_sizes.append(floor((max_sizes[-1] + 1) * ratio))
        self._largest = np.minimum(max_sizes, 1 << 31)
        self.n_segments = self._largest * (self._below - self._above) // self._above + 1

    def visits(self, sizes: np.ndarray) -> BandAssignments:
        """Assign each set to its home band, and to the band below if that could contain a match."""
        home_bands = np.searchsorted(self._largest, sizes)
        lowest_bands = np.searchsorted(
            self._largest, -(-sizes * self._above // self._below)
        )
        replicated = np.flatnonzero(lowest_bands < home_bands)
        set_indices = np.concatenate([np.arange(len(sizes)), replicated])
        is_home = np.arange(len(set_indices)) < len(sizes)
        return BandAssignments(
            set_indices, np.concatenate([home_bands, lowest_bands[replicated]]), is_home
        )

    def most_differences(
        self, sizes: np.ndarray, assignments: BandAssignments, with_larger: bool
    ) -> np.ndarray:
        """Return the maximum symmetric difference size to a similar set, per band assignment."""
        sizes = sizes[assignments.owner]
        max_home_sizes = sizes * self._below // self._above if with_larger else sizes
        max_match_sizes = np.where(
            assignments.is_home, max_home_sizes, self._largest[assignments.band]
        )
        return (
            (sizes + max_match_sizes)
            * (self._below - self._above)
            // (self._below + self._above)
        )

    def segments(
        self, shingles: np.ndarray, offsets: np.ndarray, assignments: BandAssignments
    ) -> SegmentSignatures:
        """Compute each segment's signature: the sum of its elements plus a hash of its band and index.

        Signatures are additive, so subtracting an element gives the segment's signature without it.
        """
        sizes = np.diff(offsets)[assignments.owner]
        segment_counts = self.n_segments[assignments.band]
        elements = np.concatenate(
            [shingles[offsets[i] : offsets[i + 1]] for i in assignments.owner]
        )
        segment_offsets = batches.lengths_to_offsets(segment_counts)
        # Segments are hash ranges, so each segment's elements are contiguous in a sorted set.
        segment_ids = (elements >> np.uint64(33)).view(np.int64) * np.repeat(
            segment_counts, sizes
        ) >> 31
        segment_ids += np.repeat(segment_offsets[:-1], sizes)
        element_offsets = batches.lengths_to_offsets(
            np.bincount(segment_ids, minlength=segment_offsets[-1])
        )
        segment_keys = np.repeat(
            assignments.band << 40, segment_counts
        ) + batches.segment_positions(segment_offsets)
        signatures = batches.segment_sums(
            elements, element_offsets
        ) + batches.splitmix64(segment_keys)
        return SegmentSignatures(signatures, segment_offsets, elements, segment_ids)
