"""Tests for chunked BPE encoding: parity with tiktoken and encode/decode round trips."""

from hashlib import sha256
from random import Random

import pytest
import tiktoken

from logsentry.llm import bpe, queries
from logsentry.llm.corpus import read_table
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support.results import collect_by_key, collect_sorted_rows


@pytest.fixture(scope="module")
def library(vocabulary):
    encoding = tiktoken.Encoding(
        "plain",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.mark.parametrize(
    ("chunk_chars", "overlap"), [(1 << 15, 256), (24, 12), (7, 3), (2, 1)]
)
def test_token_ids_are_independent_of_chunking(
    documents, vocabulary, library, chunk_chars, overlap
):
    rng = Random(2)
    fragments = [
        "'",
        "'ll",
        "l",
        "s",
        " ",
        "  ",
        "\n",
        "the",
        "é",
        "漢",
        "😀",
        "12",
        "!?",
        " ",
        "a" * 30,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(150)]
    texts += [*EDGE_CASE_TEXTS, "<|endoftext|>", "the quick brown fox " * 20]
    encoded_df = bpe.encode(documents(texts), vocabulary, chunk_chars, overlap)
    actual = collect_by_key(
        encoded_df, "doc_id", "token_ids", bpe.decode("token_ids", vocabulary)
    )
    assert actual == {
        i: (library(text), (text or "").encode()) for i, text in enumerate(texts)
    }


def test_handles_long_texts_long_words_and_duplicate_ids(
    documents, vocabulary, library
):
    long_text = "It's a long,  long text.\n" * 40_000
    long_word = "ab" * 20_000
    rows = [
        (None, long_text),
        (1, long_text),
        (1, long_text),
        (1, f"{long_text[:40_000]} {long_word} end"),
        (2, long_word),
    ]
    actual = collect_sorted_rows(bpe.encode(documents(rows), vocabulary))
    assert actual == [
        (None, library(long_text)),
        *sorted((i, library(text)) for i, text in rows[1:]),
    ]


def test_empty_input_returns_no_rows(documents, vocabulary):
    assert bpe.encode(documents([]), vocabulary).isEmpty()


def test_report_hashes_token_ids_and_decoded_bytes(spark, sample_dir, library):
    def build_expected_row(text):
        token_ids = library(text)
        serialized_ids = " ".join(map(str, token_ids))
        return (
            len(token_ids),
            sha256(serialized_ids.encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    texts = collect_by_key(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    report = collect_by_key(queries.encoding_round_trip(spark, sample_dir))
    assert report == {
        doc_id: build_expected_row(text) for doc_id, text in texts.items()
    }
