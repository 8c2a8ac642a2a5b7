"""Tests for the token store: write/read round trips, raw shard files and lookup by key."""

import zlib
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from logsentry.llm import perfect_hash, queries
from logsentry.llm.corpus import read_table, resolve_tokenizer_path
from logsentry.llm.subwords import SubwordEncoder
from logsentry.llm.token_store import open_token_store, write_token_store
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support.results import collect_by_key, collect_rows, collect_sorted_rows

END_TOKEN_ID = 2


@pytest.fixture(scope="module")
def tokenizer_path():
    return resolve_tokenizer_path(queries.TOKENIZER_FILE)


def expected_rows(sorted_rows, tokenizer_path, end_id=END_TOKEN_ID):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    offset = 0
    expected = []
    for doc_id, text in sorted_rows:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            end_id,
        ]
        expected.append((doc_id, offset, token_ids))
        offset += len(token_ids)
    return expected


@pytest.mark.parametrize("size", [1, 2, 3, 10, 50_000])
def test_hash_is_minimal_and_perfect(size):
    keys = np.arange(size, dtype=np.uint64) * np.uint64(1 << 40)
    pilots = perfect_hash.find_pilots(keys)[perfect_hash.bucket_indices(keys, size)]
    assert sorted(perfect_hash.slot_indices(keys, pilots, size)) == list(range(size))


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_splitting_texts_into_pieces_preserves_token_ids(name):
    rng = Random(3)
    path = resolve_tokenizer_path(name)
    fragments = [*"'sl \n.,!é漢😀1 \u0085 \x1c", "  ", "the", "<|endoftext|>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(2_000)
    ]
    token_ids, offsets = SubwordEncoder(path)(pa.array(texts))
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == [e.ids for e in expected]


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, documents, tokenizer_path, tmp_path
):
    sorted_rows = [
        (None, "no id"),
        (-(2**63), "least"),
        *enumerate(EDGE_CASE_TEXTS),
        (7, "a"),
        (7, "a"),
    ]
    sorted_rows += [
        (7, "b"),
        (8, "long text " * 100_000),
        *((i, f"text {i}") for i in range(10, 300)),
    ]
    docs_df = documents(Random(4).sample(sorted_rows, len(sorted_rows)))
    store_dir = tmp_path / "a store"
    write_token_store(
        docs_df, str(store_dir), tokenizer_path, END_TOKEN_ID, keys_per_index_file=20
    )
    store = open_token_store(spark, str(store_dir))
    expected = expected_rows(sorted_rows, tokenizer_path)

    actual = collect_rows(store.lookup(docs_df).orderBy("start"))
    assert [
        (*id_and_offset, np.frombuffer(token_bytes, "<u4").tolist())
        for *id_and_offset, token_bytes in actual
    ] == expected
    payload = b"".join(
        Path(store_dir, name).read_bytes() for name, size in store.shards if size
    )
    assert np.frombuffer(payload, "<u2").tolist() == [
        i for row in expected for i in row[2]
    ]
    assert store.get(None).tolist() == expected[0][2]
    assert store.get(7, copy_no=2).tolist() == expected[len(EDGE_CASE_TEXTS) + 4][2]
    assert all(
        store.get(missing_id) is None for missing_id in (9, -1, *range(300, 400))
    )
    assert collect_by_key(
        store.lookup(documents([(9, ""), (11, ""), (13, "")]))
    ).keys() == {11, 13}
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, str(store_dir), tokenizer_path, END_TOKEN_ID)


def test_token_ids_above_uint16_widen_payload_dtype(
    documents, tokenizer_path, tmp_path
):
    store = write_token_store(
        documents(["a"]), str(tmp_path), tokenizer_path, end_id=70_000
    )
    assert (
        store.get(0).tolist() == expected_rows([(0, "a")], tokenizer_path, 70_000)[0][2]
    )


def test_empty_input_creates_empty_store(documents, tokenizer_path, tmp_path):
    store = write_token_store(
        documents([]), str(tmp_path), tokenizer_path, END_TOKEN_ID
    )
    assert store.get(0) is None and store.lookup(documents(["a"])).isEmpty()


def test_report_contains_offsets_and_checksums(spark, sample_dir, tokenizer_path):
    sorted_rows = collect_sorted_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    assert collect_sorted_rows(queries.stored_tokens(spark, sample_dir)) == [
        (doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for doc_id, offset, token_ids in expected_rows(sorted_rows, tokenizer_path)
    ]
