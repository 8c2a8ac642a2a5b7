"""Tests for the Jaccard similarity join against an all-pairs comparison, using synthetic texts."""

import re
from random import Random

import pytest

from logsentry.llm import jaccard_join, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    compute_jaccard_edges,
    generate_random_words,
    find_connected_components,
)
from tests.support.results import collect_by_key, collect_rows, collect_sorted_rows


def make_word_shingles(text, shingle_size):
    words = tuple(re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()))
    return {
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def build_corpus():
    """Build texts with edit chains, two near-duplicate clusters, nested prefixes and shared boilerplate."""
    rng, texts = Random(12), []
    for length in (3, 12, 30, 80, 400):
        words = generate_random_words(rng, length)
        for _ in range(12):
            words = apply_random_edits(rng, words, 1 + length // 70) or ["again"]
            texts.append(words)
    seed_words = generate_random_words(rng, 150)
    for base_words in (seed_words, apply_random_edits(rng, seed_words, 9)):
        texts += [
            apply_random_edits(rng, base_words, rng.randint(0, 5)) for _ in range(70)
        ]
    prefix_words = generate_random_words(rng, 60)
    boilerplate = generate_random_words(rng, 60)
    texts += [
        prefix_words[:length] for length in (4, 5, 8, 9, 20, 23, 24, 37, 43, 44, 54, 60)
    ]
    texts += [
        boilerplate + generate_random_words(rng, rng.randint(3, 20)) for _ in range(40)
    ]
    rng.shuffle(texts)
    return [*map(" ".join, texts), *EDGE_CASE_TEXTS, "a b c", "X"]


@pytest.mark.parametrize(
    ("width", "threshold", "tile"), [(4, 0.85, 1), (5, 0.8, 512), (1, 1, 512)]
)
def test_components_match_brute_force(documents, monkeypatch, width, threshold, tile):
    monkeypatch.setattr(jaccard_join, "_TILE_SETS", tile)
    shingle_sets = {
        doc_id: make_word_shingles(text, width)
        for doc_id, text in enumerate(build_corpus())
    }
    component_ids = find_connected_components(
        shingle_sets, compute_jaccard_edges(shingle_sets, threshold)
    )
    result_df = jaccard_join.assign_similarity_components(
        documents(build_corpus()), width, threshold
    )
    assert collect_by_key(
        result_df, "doc_id", "n_shingles", "component_id", "is_first", "key"
    ) == {
        i: (len(shingle_sets[i]), component_ids[i], component_ids[i] == i, "theirs")
        for i in shingle_sets
    }


@pytest.mark.parametrize("threshold", [0.85, 0.5])
def test_pairs_and_membership_cover_each_edge_once(documents, monkeypatch, threshold):
    monkeypatch.setattr(jaccard_join, "_TILE_SETS", 20)
    shingle_sets = [make_word_shingles(text, 4) for text in build_corpus()]
    canonical_ids = {
        doc_id: shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    }
    edges = compute_jaccard_edges(
        {doc_id: shingle_sets[doc_id] for doc_id in canonical_ids.values()}, threshold
    )
    pairs_df, membership_df = jaccard_join.find_similar_pairs(
        documents(build_corpus()), 4, threshold
    )
    assert collect_by_key(membership_df) == canonical_ids
    assert collect_sorted_rows(pairs_df) == [
        (*pair, similarity) for pair, similarity in sorted(edges.items())
    ]


def test_keeps_one_document_per_component_with_null_or_duplicate_ids(documents):
    long_doc_words = generate_random_words(Random(13), 60_000)
    rows = [(None, "a b"), (3, "A  b"), (3, "A  b"), (3, "other"), (None, "lone")]
    rows += [
        (4, None),
        (5, ""),
        (7, " ".join(long_doc_words[:-9])),
        (6, " ".join(long_doc_words)),
    ]
    deduplicated_df = jaccard_join.drop_near_duplicates(documents(rows))
    assert deduplicated_df.columns == documents([]).columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        rows[i] for i in (4, 1, 3, 5, 6, 8)
    ]


def test_empty_input_returns_no_rows(documents):
    assert collect_rows(jaccard_join.assign_similarity_components(documents([]))) == []
