"""Tests for exact top-k vector search against a brute-force reference."""

from math import floor, inf, isfinite, nan
from random import Random

import pytest

from logsentry.llm import queries
from logsentry.llm.top_k import quantize, top_k
from tests.llm.support import with_conflicting_columns
from tests.support.results import collect_sorted_rows


def run_top_k(spark, rows, **options):
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    quantized_df = quantize(with_conflicting_columns(embeddings_df))
    return collect_sorted_rows(
        top_k(quantized_df.filter("vec_id % 10 = 0"), quantized_df, **options)
    )


def brute_force_top_k(rows, k):
    vectors = [
        (vec_id, tuple(floor(1024 * x) for x in vector))
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and isfinite(x) for x in vector)
    ]
    hits = []
    for query_id, query in {pair for pair in vectors if pair[0] % 10 == 0}:
        negated_scores = [
            (
                -max(
                    -(2**63), min(2**63 - 1, sum(x * y for x, y in zip(query, vector)))
                ),
                vec_id,
            )
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(negated_scores)[:k], 1)
        ]
    return sorted(hits)


@pytest.mark.parametrize("options", [{}, {"tile_components": 40, "fan_in": 3}])
def test_matches_brute_force_for_any_tiling_and_breaks_ties_by_id(spark, options):
    rng = Random(1)
    rows = [
        (i, [rng.choice([-1.0, -0.0004, 0.5, 1.0]) for _ in range(3)])
        for i in range(300)
    ]
    assert run_top_k(spark, rows, k=7, **options) == brute_force_top_k(rows, 7)


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, []),
        (2, [3.0]),
        (10, [1.0, 1.0, 1.0]),
    ]
    large_value_rows = [
        (20, [2.0**20 + 2**-10, 1.0]),
        (3, [2.0**20 + 2**-9, 2**-10]),
        (4, [-1e15, 0.0]),
    ]
    invalid_rows = [
        (30, None),
        (5, [None, 1.0]),
        (6, [nan]),
        (40, [-inf]),
        (None, [9.0]),
    ]
    rows = valid_rows + large_value_rows + invalid_rows
    assert run_top_k(spark, rows) == brute_force_top_k(rows, 10)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert run_top_k(spark, rows) == []
