"""Tests for language ID: string kernel, held-out accuracy and edge cases, using synthetic languages."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr

from logsentry.llm import queries
from logsentry.llm.corpus import read_table
from logsentry.llm.language_id import (
    LandmarkIndex,
    fit_language_identifier,
    hash_char_ngrams,
)
from tests.llm.support import generate_random_words, with_conflicting_columns
from tests.support.results import collect_by_key, collect_sorted_rows

ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "абвгд"}


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "lang string, text string")
    )


def test_kernel_counts_shared_ngrams_of_every_length():
    texts = ["Banana", "bandana", "x"]
    padded = [f" {text.lower()} " for text in texts]
    ngram_sets = [
        {t[i : i + n] for n in (1, 2, 3) for i in range(len(t) - n + 1)} for t in padded
    ]
    hashed = [hash_char_ngrams(text, 3) for text in texts]
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets] for a in ngram_sets
    ]
    assert np.array([*map(LandmarkIndex(hashed).kernel, hashed)]) == pytest.approx(
        np.array(expected)
    )


@pytest.mark.parametrize("n_languages", [2, 10])
def test_scores_match_exact_kernel_for_long_texts_with_large_alphabets(
    spark, documents, n_languages
):
    rng = Random(7)

    def generate_text(language):
        return "".join(
            chr(0x4E00 + 500 * language + rng.randrange(500)) for _ in range(30_000)
        )

    def extract_ngrams(text):
        text = f" {text} "
        return {text[i : i + n] for n in (1, 2, 3, 4) for i in range(len(text) - n + 1)}

    train_texts = [*map(generate_text, range(n_languages))]
    test_text = generate_text(1)
    ngram_sets = [*map(extract_ngrams, [*train_texts, test_text])]
    exact_kernel = np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets[:-1]]
            for a in ngram_sets
        ]
    )
    expected = np.linalg.solve(
        exact_kernel[:-1] + 0.1 * np.eye(n_languages), exact_kernel[-1]
    )
    model = fit_language_identifier(
        make_labelled_df(spark, [(str(i), t) for i, t in enumerate(train_texts)])
    )
    predictions = collect_by_key(
        model.predict(documents([test_text])), "lang_pred", "score"
    )
    assert predictions == {"1": pytest.approx(expected[1], 1e-5)}


def test_learns_rare_language_from_capped_sample(spark, documents):
    rng = Random(6)

    def generate_text(language, n_words=20):
        return " ".join(generate_random_words(rng, n_words, ALPHABETS[language]))

    rows = [
        (language, generate_text(language))
        for language in ["aa"] * 300 + ["bb"] * 50 + ["cc"] * 3
    ]
    edge_case_rows = [
        (None, generate_text("aa")),
        ("dd", None),
        ("dd", "123"),
        *rows[:1] * 500,
    ]
    train_df = make_labelled_df(spark, rows + edge_case_rows)
    model = fit_language_identifier(train_df, landmarks=30, texts_per_language=40)
    test_rows = [
        (None, generate_text("aa")),
        (1, generate_text("bb", 100_000)),
        *[(2, generate_text("cc", 2))] * 2,
    ]
    predictions_df = model.predict(
        documents([*test_rows, (3, None), (4, ""), (5, "12 !")])
    )
    assert model.languages == list(ALPHABETS)
    assert [
        row[1]
        for row in collect_sorted_rows(predictions_df.select("doc_id", "lang_pred"))
    ] == [
        *("aa", "bb", "cc", "cc"),
        *["und"] * 3,
    ]
    assert predictions_df.filter(
        ~col("score").between(0, 1) | (col("key") != "theirs")
    ).isEmpty()


def test_handles_empty_inputs_and_ties(spark, documents):
    untrained_model = fit_language_identifier(make_labelled_df(spark, []))
    assert collect_by_key(
        untrained_model.predict(documents(["abc"])), "lang_pred", "score"
    ) == {"und": 0}
    tied_model = fit_language_identifier(
        make_labelled_df(spark, [("bb", "abc"), ("aa", "abc")])
    )
    assert tied_model.predict(documents(["abc"])).first().lang_pred == "aa"
    assert tied_model.predict(documents([])).isEmpty()


def test_report_is_accurate_on_held_out_documents(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    held_out_df = queries.predicted_languages(spark, sample_dir).filter("held_out")
    evaluation_df = held_out_df.join(labels_df, "doc_id")
    assert evaluation_df.agg(avg(expr("int(lang = lang_pred)"))).first()[0] > 0.97
