"""Tests for graph algorithms: results against brute force, and iteration counts on long chains."""

from itertools import pairwise
from random import Random

import pytest

from logsentry.operators import graphs
from tests.support.results import collect_by_key


@pytest.fixture
def staged(monkeypatch):
    """Record the DataFrames staged by the graph algorithms, roughly one per iteration."""
    staged_dfs, original_stage = [], graphs.stage
    monkeypatch.setattr(
        graphs,
        "stage",
        lambda df: staged_dfs.append(original_stage(df)) or staged_dfs[-1],
    )
    return staged_dfs


def test_find_forest_roots_converges_quickly_on_deep_tree(spark, staged):
    nodes = [(0, None), (-1, None), (-2, 499), *((n, n - 1) for n in range(1, 1_000))]
    roots_df = graphs.find_forest_roots(
        spark.createDataFrame(nodes, "node int, parent int")
    )
    assert collect_by_key(roots_df) == {-1: (-1, 0), -2: (0, 500)} | {
        n: (0, n) for n in range(1_000)
    }
    assert len(staged) <= 12


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_converges_quickly_on_long_chain(spark, staged, shuffled):
    nodes = Random(4).sample(range(1_000), 1_000) if shuffled else list(range(1_000))
    edges_df = spark.createDataFrame(list(pairwise(nodes)), "node int, neighbour int")
    assert collect_by_key(graphs.connected_components(edges_df)) == dict.fromkeys(
        nodes, 0
    )
    assert len(staged) <= 18


def test_connected_components_match_naive_set_merging(spark):
    random = Random(5)
    edges = [(random.randrange(400), random.randrange(400)) for _ in range(220)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    components_df = graphs.connected_components(
        spark.createDataFrame(edges, "node int, neighbour int")
    )
    assert collect_by_key(components_df) == {
        node: min(component) for node, component in components.items()
    }


def earliest(spark, start_nodes, edges):
    return collect_by_key(
        graphs.compute_earliest_arrivals(
            spark.createDataFrame(start_nodes, "node int, ts int"),
            spark.createDataFrame(edges, "origin int, target int, ts int"),
        )
    )


@pytest.mark.parametrize("seed", [6, 7])
def test_earliest_arrivals_match_brute_force_edge_relaxation(spark, seed):
    random = Random(seed)
    edges = [
        (random.randrange(80), random.randrange(80), random.randrange(12))
        for _ in range(260)
    ]
    start_nodes = [(0, 5), (0, 2), (1, 0), (99, 3)]
    expected = {0: 2, 1: 0, 99: 3}
    for origin, target, ts in edges * 80:
        if expected.get(origin, 99) <= ts < expected.get(target, 99):
            expected[target] = ts
    assert len(expected) > 20
    assert earliest(spark, start_nodes, edges) == expected


def test_earliest_arrivals_ignore_edges_before_origin_is_reached(spark):
    edges = [(1, 2, 5), (2, 3, 5), (3, 1, 6), (3, 4, 4), (None, 5, 9), (6, 6, 9)]
    assert earliest(spark, [(1, 5)], edges) == {1: 5, 2: 5, 3: 5}
