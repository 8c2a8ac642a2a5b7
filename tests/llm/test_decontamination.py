"""Tests for benchmark decontamination against a brute-force sliding-window search."""

import re
from math import ceil
from random import Random

import pytest

from logsentry.llm import queries
from logsentry.llm.decontamination import decontaminate
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support.results import collect_by_key, collect_sorted_rows


@pytest.fixture
def items(spark):
    schema = "item_id long, text string"
    return lambda rows: with_conflicting_columns(spark.createDataFrame(rows, schema))


def tokenize_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_decontaminate(text, benchmark, min_words, min_coverage):
    words = tokenize_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in benchmark
    ):
        window_size = min(min_words, ceil(min_coverage * len(item_words)))
        windows = [
            item_words[i : i + window_size]
            for i in range(len(item_words) - window_size + 1)
        ]
        for start in range(len(words) - window_size + 1):
            if item_words and words[start : start + window_size] in windows:
                matched_positions.update(range(start, start + window_size))
                matched_item_ids.add(str(item_id))
    remaining_words = [
        word for position, word in enumerate(words) if position not in matched_positions
    ]
    return len(words), len(matched_positions), sorted(matched_item_ids), remaining_words


@pytest.mark.parametrize(
    ("limits", "chars"), [((6, 1), 10**6), ((7, 0.75), 10**6), ((6, 1), 200)]
)
def test_decontamination_matches_brute_force(documents, items, limits, chars):
    rng = Random(5)

    def generate_text(words, min_words, max_words):
        separator = rng.choice([" ", ", ", "_"])
        return separator.join(rng.choices(words, k=rng.randint(min_words, max_words)))

    benchmark = [
        *enumerate(
            [*(generate_text("aBé", 3, 14) for _ in range(25)), None, "", "...", "x"]
        )
    ]
    texts = [*(generate_text("aaAbbBééz", 0, 50) for _ in range(200)), *EDGE_CASE_TEXTS]
    result_df = decontaminate(
        documents(texts), items(benchmark), *limits, chars_per_pass=chars
    )
    results = collect_by_key(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "clean_text"
    )
    assert {
        i: (*result[:3], tokenize_words(result[3])) for i, result in results.items()
    } == {
        i: brute_force_decontaminate(text, benchmark, *limits)
        for i, text in enumerate(texts)
    }


def test_removes_only_matched_span_and_preserves_other_columns(documents, items):
    long_text = "filler " * 300_000
    rows = [
        (1, "Say: One, two THREE! Done."),
        (1, "Say: One, two THREE! Done."),
        (None, None),
    ]
    benchmark = [(None, "one two three"), (4, "one two three"), (4, "one two three")]
    result_df = decontaminate(
        documents([*rows, (2, long_text + "one two three")]), items(benchmark)
    )
    assert collect_sorted_rows(
        result_df.select("doc_id", "clean_text", "item_ids", "row")
    ) == [
        (None, None, [], "theirs"),
        *[(1, "Say: ! Done.", ["", "4"], "theirs")] * 2,
        (2, long_text, ["", "4"], "theirs"),
    ]


def test_large_benchmark_avoids_driver_collect_and_scans_corpus_once(
    spark, documents, items, tmp_path, monkeypatch
):
    documents(["item 0 and item 29"]).write.parquet(str(tmp_path / "documents"))
    corpus_df = spark.read.parquet(str(tmp_path / "documents"))
    monkeypatch.setattr(type(corpus_df), "toLocalIterator", None)
    result_df = decontaminate(
        corpus_df, items([(n, f"item {n}") for n in range(30)]), chars_per_pass=99
    )
    assert sorted(result_df.inputFiles()) == sorted(corpus_df.inputFiles())
    assert collect_by_key(result_df, "clean_text", "item_ids") == {" and ": ["0", "29"]}


def test_handles_empty_corpus_or_benchmark(documents, items):
    assert decontaminate(documents([]), items([(1, "a")])).isEmpty()
    assert collect_by_key(
        decontaminate(documents(["a b"]), items([])), "n_words", "n_hit"
    ) == {2: 0}
