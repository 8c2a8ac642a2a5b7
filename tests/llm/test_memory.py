"""Tests for memory retained on the driver after a pipeline step, using synthetic texts."""

import gc
from types import SimpleNamespace

import pyarrow as pa
import tiktoken

from logsentry.llm import bpe
from logsentry.llm.quality import fit_quality_model
from tests.support.results import collect_rows


def test_fit_releases_training_sample_memory(spark, documents, monkeypatch):
    docs_df = documents([f"word{doc_id} " * 5_000 for doc_id in range(20)])
    labels_df = spark.createDataFrame(
        [(n, n % 2) for n in range(20)], "doc_id long, quality int"
    )
    gc.collect()
    baseline_bytes = pa.total_allocated_bytes()
    bytes_at_release = []
    mock_pool = SimpleNamespace(
        release_unused=lambda: bytes_at_release.append(pa.total_allocated_bytes())
    )
    monkeypatch.setattr(pa, "default_memory_pool", lambda: mock_pool)
    assert fit_quality_model(docs_df, labels_df, steps=2).weights.any()
    assert bytes_at_release and bytes_at_release[-1] - baseline_bytes < 4_096


def test_merge_tables_are_built_only_on_executors(documents, monkeypatch):
    monkeypatch.delattr(tiktoken, "Encoding")
    vocabulary = bpe.Vocabulary(
        {bytes([code]): code for code in range(256)} | {b"ab": 256}
    )
    assert collect_rows(bpe.encode(documents(["abc"]), vocabulary)) == [(0, [256, 99])]
