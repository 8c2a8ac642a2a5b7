"""Tests for the cached piece encoder against uncached encoding."""

from unittest.mock import patch

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from logsentry.llm import pieces
from logsentry.llm.batches import lengths_to_offsets, pack_lists


def to_code_points(some):
    return [list(map(ord, piece)) for piece in some]


def encode_texts(encoder, texts):
    flat_pieces = pa.array([piece for text in texts for piece in text], pa.string())
    return pack_lists(
        *encoder(flat_pieces, lengths_to_offsets([len(text) for text in texts]))
    ).to_pylist()


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.lists(st.text("aé😀", max_size=2), max_size=6), max_size=4),
        max_size=5,
    ),
    st.sampled_from([0, 100, 1 << 20]),
)
@example([[], [[]], [[""]], [["a", ""], ["a"]]], 100)
def test_token_ids_are_independent_of_cache_state(batches, cache_bytes):
    encoder = pieces.CachedPieceEncoder(to_code_points)
    with patch.object(pieces, "_CACHE_BYTES", cache_bytes):
        for texts in batches:
            assert encode_texts(encoder, texts) == to_code_points(map("".join, texts))


def test_cached_piece_is_not_reencoded():
    cache_misses = []
    encoder = pieces.CachedPieceEncoder(
        lambda some: cache_misses.extend(some) or to_code_points(some)
    )
    encode_texts(encoder, [["a", "b", "a"]])
    encode_texts(encoder, [["b", "c"], ["a"]])
    assert cache_misses == ["a", "b", "c"]
