"""Split texts into pieces, such as words, and cache the token ids of repeated pieces."""

import string
from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logsentry.llm.batches import pack_strings, to_python_strings, unpack_strings

_CACHE_BYTES = 32 << 20

_LETTERS = string.ascii_letters.encode()
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))
# UTF-8 lead bytes of U+00C0 to U+07FF, a range that contains no whitespace.
_TWO_BYTE_LEADS = bytes(range(0xC3, 0xE0))
_PUNCTUATION = b".,!?;:%$&#*"


def split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at context-independent byte-level BPE pre-token boundaries, such as word ends.

    Returns the pieces and each text's offsets into them. A piece may contain several pre-tokens.
    """
    data, offsets = unpack_strings(texts)
    is_boundary = _find_safe_boundaries(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack_strings(data, boundaries), np.searchsorted(boundaries, offsets)


class CachedPieceEncoder:
    """Wraps a piece-to-token-ids function with a size-bounded, per-task cache.

    The cache is stored as two Arrow arrays, so only cache misses are converted to Python strings.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]]) -> None:
        self._encode = encode
        self._forget()

    def __call__(
        self, pieces: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces grouped by per-text offsets, returning token ids and per-text offsets."""
        if self._known.nbytes + self._packed_ids.nbytes > _CACHE_BYTES:
            self._forget()
        dict_encoded = pieces.dictionary_encode()
        distinct_pieces = dict_encoded.dictionary.cast(pa.large_string())
        # Build the hash table from the batch's pieces, since there are fewer than in the cache.
        batch_indices = (
            pc.index_in(self._known, distinct_pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._learn(distinct_pieces.take(misses))
        data, byte_offsets = unpack_strings(
            self._packed_ids.take(cache_indices).take(dict_encoded.indices)
        )
        return np.frombuffer(data, np.int32), byte_offsets[offsets] // 4

    def _learn(self, pieces: pa.Array) -> None:
        ids, offsets = array("i"), [0]
        for piece_ids in self._encode(to_python_strings(pieces)):
            ids.fromlist(piece_ids)
            offsets.append(len(ids))
        packed = pack_strings(
            ids.tobytes(), ids.itemsize * np.array(offsets), pa.binary()
        )
        self._known = pa.concat_arrays([self._known, pieces])
        self._packed_ids = pa.concat_arrays(
            [self._packed_ids, packed.cast(pa.large_binary())]
        )

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._packed_ids = pa.array([], pa.large_binary())


def _find_safe_boundaries(data: bytes) -> np.ndarray:
    def byte_mask(byte_values: bytes) -> np.ndarray:
        return np.frombuffer(
            data.translate(bytes(byte in byte_values for byte in range(256))), bool
        )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_space = byte_mask(b" ")
    is_boundary[1:-1] = byte_mask(_VISIBLE_ASCII)[:-1] & is_space[1:]
    is_boundary[2:-1] |= byte_mask(_TWO_BYTE_LEADS)[:-2] & is_space[2:]
    is_boundary[1:-1] |= byte_mask(_LETTERS)[:-1] & byte_mask(_PUNCTUATION)[1:]
    return is_boundary
