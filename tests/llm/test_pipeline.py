"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from logsentry.sources.scratch import stage
from tests.llm.support import generate_random_words
from tests.support.results import collect_by_key, collect_sorted_rows

BENCHMARK_QUESTION = "what is the sum of the first ten odd numbers and why"


@pytest.fixture
def corpus_dir(spark, documents, tmp_path):
    def write_corpus(rows, labels):
        tables = {
            "documents": documents(rows).withColumn(
                "n_chars", length("text").cast("long")
            ),
            "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
            "benchmark": spark.createDataFrame(
                [(1, BENCHMARK_QUESTION)], "item_id long, text string"
            ),
        }
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_corpus


def test_pipeline_applies_every_stage(spark, corpus_dir):
    rng = Random(17)

    def generate_text(n_words=60):
        return " ".join(generate_random_words(rng, n_words))

    clean_texts = [generate_text() for _ in range(30)]
    unique_line = generate_text()
    context_text = generate_text(200)
    rewrapped_text = clean_texts[1].replace(" ", "\n", 59).replace("\n", " ", 30)
    texts = [
        *clean_texts,
        f"{clean_texts[0]}!\n{unique_line}",
        clean_texts[0],
        rewrapped_text,
        f"{context_text} {BENCHMARK_QUESTION}.",
    ]
    low_quality_docs = {
        100 + i: generate_text().replace(" ", " $$$ ") for i in range(20)
    }
    labels = [
        *((doc_id, 1) for doc_id in range(25)),
        *((doc_id, 0) for doc_id in range(100, 115)),
    ]
    encoded_df = corpus_pipeline.run(
        spark, corpus_dir([*enumerate(texts), *low_quality_docs.items()], labels)
    )

    expected = {
        **dict(enumerate(clean_texts)),
        30: unique_line,
        33: f"{context_text} .",
    }
    assert collect_by_key(encoded_df, "doc_id", "decoded_sha256") == {
        doc_id: sha256(text.encode()).hexdigest() for doc_id, text in expected.items()
    }


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, corpus_dir):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        *[(3, "twice")] * 2,
        (4, f"twice\n{BENCHMARK_QUESTION} x"),
    ]
    input_dir = corpus_dir([*rows, (5, BENCHMARK_QUESTION.upper())], [(None, None)])
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    schema = docs_df.schema
    for _, run_stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(run_stage(spark, docs_df, input_dir))
        assert docs_df.schema == schema
    assert collect_sorted_rows(
        docs_df.select("doc_id", "text", "n_chars", "n_words", "original")
    ) == [
        (doc_id, text, None if text is None else len(text), "theirs", "theirs")
        for doc_id, text in [*rows[:4], (4, " x")]
    ]
    assert corpus_pipeline.encode_documents(spark, docs_df, input_dir).count() == 5


def test_empty_corpus_returns_no_rows(spark, corpus_dir):
    assert corpus_pipeline.run(spark, corpus_dir([], [])).isEmpty()
