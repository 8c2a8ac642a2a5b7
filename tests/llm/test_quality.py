"""Tests for the quality classifier: gradients, attention and held-out accuracy, using synthetic texts."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, expr

from logsentry.llm import queries
from logsentry.llm.corpus import read_table
from logsentry.llm.learning import count_parameters
from logsentry.llm.passages import N_FEATURES, extract_passage_features
from logsentry.llm.quality import PARAMETER_SHAPES, BagForwardPass, fit_quality_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support.results import collect_rows, collect_sorted_rows

JUNK_WORDS = ["$$$"] * 48


@pytest.fixture
def labels(spark):
    schema = "doc_id long, quality int"
    return lambda rows: with_conflicting_columns(spark.createDataFrame(rows, schema))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(7)
    weights = rng.normal(0, 0.3, count_parameters(PARAMETER_SHAPES))
    features = rng.normal(size=(9, N_FEATURES))
    offsets = np.array([0, 1, 5, 9])
    targets = np.array([1.0, 0.0, 1.0])

    def compute_loss(params):
        return -np.log(
            np.abs(
                1 - targets - BagForwardPass(params, features, offsets).probabilities
            )
        ).mean()

    gradient = BagForwardPass(weights, features, offsets).gradient(targets)
    for step in 1e-6 * rng.normal(size=(5, len(weights))):
        central_difference = (
            compute_loss(weights + step) - compute_loss(weights - step)
        ) / 2
        assert central_difference == pytest.approx(gradient @ step, 1e-4)


def test_attention_locates_junk_passage_from_document_labels(documents, labels):
    rng = Random(8)

    def generate_text(n_passages, junk_index=None):
        passages = [
            JUNK_WORDS if n == junk_index else generate_random_words(rng, 48)
            for n in range(n_passages)
        ]
        return " ".join(word for passage in passages for word in passage)

    train_texts = [
        generate_text(6, None if doc_id % 2 else rng.randrange(6))
        for doc_id in range(80)
    ]
    label_rows = [
        *((n, n % 2) for n in range(80)),
        (None, 1),
        (1, None),
        (1, 1),
        (999, 0),
    ]
    model = fit_quality_model(
        documents(train_texts), labels(label_rows), max_documents=60
    )
    assert (
        BagForwardPass(
            model.weights,
            *extract_passage_features(pa.array([generate_text(9, 7)]), 48),
        ).attention[7]
        > 0.9
    )

    test_texts = [
        generate_text(20),
        generate_text(20, junk_index=19),
        generate_text(3_000),
        *EDGE_CASE_TEXTS,
    ]
    test_df = documents(
        [*enumerate(test_texts), (None, test_texts[0]), (0, test_texts[0])]
    )
    scores = [
        score
        for _, score in collect_sorted_rows(test_df.select("doc_id", model.score()))
    ]
    assert scores[:3] == pytest.approx([scores[0]] * 3)
    assert scores[0] > 0.9 and scores[3] < 0.1 and scores[4] > 0.9
    assert all(0 <= score <= 1 for score in scores)


def test_scores_default_to_one_half_without_training_examples(documents, labels):
    for texts, label_rows in [([], [(0, 1)]), (["a"], []), (["too long"], [(0, 1)])]:
        model = fit_quality_model(
            documents(texts), labels(label_rows), max_text_bytes=1
        )
        assert collect_rows(documents(texts).select(model.score())) == [(0.5,)] * len(
            texts
        )


def test_report_is_accurate_on_held_out_documents(spark, sample_dir):
    held_out_df = queries.quality_scores(spark, sample_dir).filter("held_out")
    evaluation_df = held_out_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    assert evaluation_df.agg(avg(expr("int(predicted = quality)"))).first()[0] > 0.97
