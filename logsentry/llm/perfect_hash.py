"""Minimal perfect hashing by hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are hashed into buckets of about two keys each. Every bucket has a pilot: a seed that maps its
keys to free slots or, if negative, the bitwise complement of its only key's slot. As a result,
n keys fill exactly n slots, and a lookup reads a single pilot.
"""

import numpy as np

from logsentry.llm.batches import lengths_to_offsets, splitmix64

PILOT_DTYPE = np.dtype("<i4")


def bucket_count(n_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for `n_keys` keys."""
    return n_keys // 2 + 1


def bucket_indices(keys: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's bucket index, which is also the index of its pilot."""
    return (splitmix64(keys) % np.uint64(bucket_count(n_keys))).astype(np.int64)


def slot_indices(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot, given its pilot. Unknown keys map to an arbitrary slot."""
    hashed_slots = (splitmix64(keys ^ splitmix64(pilots)) % np.uint64(n_keys)).astype(
        np.int64
    )
    return np.where(pilots < 0, ~pilots, hashed_slots)


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find the pilots for distinct unsigned 64-bit keys, placing the largest buckets first."""
    n_keys = len(keys)
    if (np.diff(np.sort(keys)) == 0).any():
        raise ValueError("the keys of a perfect hash must be distinct")
    buckets = bucket_indices(keys, n_keys)
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(n_keys))
    keys_by_bucket = keys[np.argsort(buckets)]
    offsets = lengths_to_offsets(bucket_sizes)
    pilots = np.zeros(len(bucket_sizes), PILOT_DTYPE)
    is_occupied = np.zeros(n_keys, bool)
    for size in range(bucket_sizes.max(), 1, -1):
        pending_buckets = np.flatnonzero(bucket_sizes == size)
        while len(pending_buckets):
            bucket_keys = keys_by_bucket[
                offsets[pending_buckets, None] + np.arange(size)
            ]
            slots = slot_indices(bucket_keys, pilots[pending_buckets, None], n_keys)
            is_first_occurrence = np.zeros(slots.shape, bool)
            is_first_occurrence.flat[np.unique(slots, return_index=True)[1]] = True
            is_collision_free = (is_first_occurrence & ~is_occupied[slots]).all(axis=1)
            is_occupied[slots[is_collision_free]] = True
            pending_buckets = pending_buckets[~is_collision_free]
            pilots[pending_buckets] += 1
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~is_occupied)
    return pilots
