"""Tests for unigram scores and attention model probabilities, using synthetic texts."""

import re
from collections import Counter
from dataclasses import replace
from math import log10
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logsentry.llm import queries
from logsentry.llm.attention import Architecture, WindowForwardPass
from logsentry.llm.corpus import in_fold, read_table
from logsentry.llm.language_model import fit_language_model, subword_ids
from logsentry.llm.learning import named_views, count_parameters
from logsentry.llm.word_counts import (
    RESULT_COLUMNS,
    count_words,
    compute_unigram_scores,
)
from logsentry.sources.scratch import stage
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support.results import collect_by_key, collect_rows, collect_sorted_rows

SMALL_ARCHITECTURE = Architecture(
    window=6, stride=4, width=8, embeddings=32, classes=16
)
COLOURS = ["red", "green", "blue", "black"]


def tokens(text):
    return [*re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()), None]


def brute_force_score(text, counts):
    doc_tokens, total = tokens(text), counts.total()
    score = sum(
        log10((counts[token] + 1) / (total + len(counts) + 1)) for token in doc_tokens
    )
    return (
        len(doc_tokens),
        sum(token in counts for token in doc_tokens),
        total,
        pytest.approx(score),
    )


@pytest.fixture(scope="module")
def encoded(documents, vocabulary):
    return lambda rows: stage(
        documents(rows).withColumn("ids", subword_ids(vocabulary))
    )


@pytest.fixture(scope="module")
def model(encoded, vocabulary):
    """Train a model on "X is X ." phrases, where the last word repeats the word two positions back."""
    rng = Random(9)
    texts = [
        " ".join(f"{c} is {c} ." for c in rng.choices(COLOURS, k=50))
        for _ in range(900)
    ]
    return fit_language_model(
        encoded([*texts, None]), vocabulary, SMALL_ARCHITECTURE, 5, 2, 50_000
    )


@pytest.mark.parametrize("frequent_words", [1, 8, 1 << 21])
def test_unigram_scores_are_independent_of_which_words_are_broadcast(
    documents, frequent_words
):
    train_texts = ["the THE the cat", "the " + "x" * 99, None, "É é", "the cat"]
    texts = [*train_texts, *EDGE_CASE_TEXTS, "a cat " * 100_000]
    test_rows = [(None, "cat dog"), *enumerate(texts), *[(99, "the")] * 2]
    counts = Counter(token for text in train_texts for token in tokens(text))
    scored_df = compute_unigram_scores(
        documents(test_rows), count_words(documents(train_texts)), frequent_words
    )
    assert collect_sorted_rows(
        scored_df.select("doc_id", *RESULT_COLUMNS, "row_no")
    ) == [
        (doc_id, *brute_force_score(text, counts), "theirs")
        for doc_id, text in test_rows
    ]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(10)
    weights = rng.normal(0, 0.5, count_parameters(SMALL_ARCHITECTURE.shapes()))
    inputs = rng.integers(32, size=(5, 6))
    targets = rng.integers(16, size=20)
    loss_mask = rng.random(20) < 0.8

    def forward(params):
        return WindowForwardPass(
            SMALL_ARCHITECTURE, named_views(params, SMALL_ARCHITECTURE.shapes()), inputs
        )

    def compute_loss(params):
        return -forward(params).log10_probabilities(targets)[loss_mask].mean() * np.log(
            10
        )

    gradient = forward(weights).gradient(targets, loss_mask)
    for step in 1e-6 * rng.normal(size=(5, len(weights))):
        central_difference = (
            compute_loss(weights + step) - compute_loss(weights - step)
        ) / 2
        assert central_difference == pytest.approx(gradient @ step, 1e-4)


def test_attention_uses_context_beyond_previous_word(encoded, model):
    scores = collect_by_key(
        encoded(["red is red .", "red is blue ."]), "doc_id", model.score("ids")
    )
    assert scores[0] > scores[1] + 1.5


def test_each_training_token_learns_a_distinct_embedding(spark, vocabulary):
    token_ids = np.append(np.arange(1000, 4000), len(vocabulary.tokens)).astype(
        np.uint16
    )
    train_df = spark.createDataFrame(
        [(0, token_ids.tobytes())], "doc_id long, ids binary"
    )
    embeddings = []
    for epochs in (0, 1):
        fitted_model = fit_language_model(
            train_df, vocabulary, SMALL_ARCHITECTURE, epochs, waves=1
        )
        embedding_table = named_views(
            fitted_model.weights, fitted_model.architecture.shapes()
        )["embedding"]
        embeddings.append(embedding_table[fitted_model.embedding_of[token_ids]])
    assert len(np.unique(embeddings[1], axis=0)) == len(token_ids)
    # The output layer is zero-initialised, so the first of the four steps updates no embeddings.
    assert (np.abs(embeddings[1] - embeddings[0]).max(axis=1) > 1e-4).mean() > 0.7


def test_next_token_probabilities_sum_to_one(model):
    vocab_size = len(model.class_of)
    sequences = np.column_stack(
        [np.tile([2266, 318, 2266, 764, 4171], (vocab_size, 1)), np.arange(vocab_size)]
    )
    scores = model.token_scores(sequences.ravel(), np.arange(0, sequences.size + 1, 6))
    assert (10 ** scores[5::6]).sum() == pytest.approx(1, abs=1e-4)


def test_each_token_is_scored_once_using_only_its_prefix(model):
    rng = np.random.default_rng(11)
    random_model = replace(
        model, weights=rng.normal(0, 0.5, len(model.weights)).astype(np.float32)
    )
    token_ids = rng.choice(np.flatnonzero(model.embedding_of > 2), 23)
    full_scores = random_model.token_scores(token_ids, np.array([0, 23]))
    prefixes = [token_ids[:length] for length in range(1, 24)]
    batched_scores = random_model.token_scores(
        np.concatenate(prefixes), np.cumsum(range(24))
    )
    assert batched_scores == pytest.approx(
        np.concatenate([full_scores[: len(p)] for p in prefixes]), abs=1e-4
    )


def test_handles_edge_case_rows_and_empty_inputs(documents, encoded, vocabulary, model):
    scores = collect_by_key(
        encoded([*EDGE_CASE_TEXTS, "z" * 500_000]), "doc_id", model.score("ids")
    )
    assert scores[0] == pytest.approx(scores[1]) and all(
        -np.inf < s < 0 for s in scores.values()
    )
    empty_counts = count_words(documents([]))
    untrained_model = fit_language_model(encoded([]), vocabulary)
    uniform_score = pytest.approx(-log10(len(vocabulary.ranks) + 1), abs=1e-4)
    assert collect_rows(encoded([None]).select(untrained_model.score("ids"))) == [
        (uniform_score,)
    ]
    assert collect_rows(
        compute_unigram_scores(documents(["a"]), empty_counts).select(*RESULT_COLUMNS)
    ) == [(2, 0, 0, 0)]
    assert compute_unigram_scores(documents([]), empty_counts).isEmpty()


def test_report_excludes_held_out_documents_from_training(spark, sample_dir):
    docs_by_id = collect_by_key(
        read_table(spark, sample_dir, "documents"), "doc_id", "text", in_fold(2, 7)
    )
    counts = Counter(
        t
        for text, held_out in docs_by_id.values()
        if not held_out
        for t in tokens(text)
    )
    report_df = queries.language_model_scores(spark, sample_dir)
    assert collect_by_key(report_df.drop("score")) == {
        doc_id: (held_out, *brute_force_score(text, counts))
        for doc_id, (text, held_out) in docs_by_id.items()
    }
    assert (
        -5.5
        < report_df.filter("held_out")
        .agg(F.sum("score") / F.sum("n_tokens"))
        .first()[0]
        < 0
    )
