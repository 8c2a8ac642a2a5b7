"""Test the NumPy batch helpers against pure-Python reference results."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from logsentry.llm import batches

TEXTS = st.lists(st.text("aB \t\né漢\x00.", max_size=30), min_size=1, max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_split_words_tokenizes_and_lowercases_each_text(texts):
    words = batches.split_words(pa.array(["before", *texts])[1:])
    actual = [
        words.values[start:end].to_pylist()
        for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [
        re.findall(r"[^ \t-\r]+", text.replace("B", "b")) for text in texts
    ]


@settings(deadline=None)
@given(TEXTS)
def test_hash_words_is_deterministic_without_collisions(words):
    words = [*words, *words, *(word + "\0" for word in words)]
    hashes = batches.hash_words(pa.array(words)).tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(words, hashes)))


def test_slice_by_size_puts_oversized_item_in_separate_batch():
    slices = batches.slice_by_size(np.array([3, 3, 50, 0, 0]), 10)
    assert [(batch_slice.start, batch_slice.stop) for batch_slice in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
    ]
