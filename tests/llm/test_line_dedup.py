"""Tests for fuzzy line deduplication against an all-pairs comparison, using synthetic texts."""

import re
from itertools import product
from random import Random

import numpy as np
import pytest

from logsentry.llm import line_dedup
from logsentry.llm.char_shingles import BuiltInShingler, NumpyShingler
from logsentry.sources import scratch
from tests.llm.support import (
    apply_random_edits,
    compute_jaccard_edges,
    generate_random_words,
    find_connected_components,
)
from tests.support.results import collect_by_key, collect_rows, collect_sorted_rows

PARAMETRIZE_USE_NUMPY = pytest.mark.parametrize("use_numpy", [False, True])


def make_char_shingles(line):
    return {line[i : i + 8] for i in range(max(len(line) - 7, 1))}


@PARAMETRIZE_USE_NUMPY
def test_keeps_one_line_per_component(documents, monkeypatch, use_numpy):
    monkeypatch.setattr(line_dedup, "_TILE_LINES", 2)
    rng, lines = Random(14), []
    for length in (2, 10, 25, 60, 200):
        words = generate_random_words(rng, length, "abcdeé漢😀")
        for _ in range(15):
            words = apply_random_edits(rng, words, 1 + length // 30) or ["again"]
            lines.append(" ".join(words))
    seed_words = generate_random_words(rng, 70)
    for base_words in (seed_words, apply_random_edits(rng, seed_words, 9)):
        lines += [
            " ".join(apply_random_edits(rng, base_words, rng.randint(0, 6)))
            for _ in range(70)
        ]
    rng.shuffle(lines)
    shingle_sets = dict(enumerate(map(make_char_shingles, lines)))
    component_ids = find_connected_components(
        shingle_sets, compute_jaccard_edges(shingle_sets, 0.8)
    )
    line_ranges = [range(start, start + 5) for start in range(0, len(lines), 5)]

    docs_df = documents(
        ["\n".join(lines[i] for i in line_range) for line_range in line_ranges]
    )
    deduplicated_df = line_dedup.dedup_lines(docs_df, use_numpy=use_numpy)
    assert collect_by_key(deduplicated_df, "doc_id", "text") == {
        doc_id: "\n".join(lines[i] for i in line_range if component_ids[i] == i)
        for doc_id, line_range in enumerate(line_ranges)
    }


@pytest.mark.parametrize("shingler", [BuiltInShingler(8), NumpyShingler(8)])
def test_lsh_bands_have_high_recall_at_threshold(spark, shingler):
    rng, lines = Random(15), []
    for n_shingles in [10, 20, 50, 300] * 500:
        line = "".join(rng.choices("abcdefghijklmnop ", k=n_shingles + 7))
        lines += [line, line[: n_shingles * 4 // 5 + 7]]
    lines_df = spark.createDataFrame(enumerate(lines), "node long, line string")
    signatures = np.array(
        [s for _, s in collect_sorted_rows(shingler.signatures(lines_df, 40))]
    )
    hash_matches = signatures[::2] == signatures[1::2]
    assert abs(hash_matches.mean() - 0.8) < 0.01
    assert hash_matches.reshape(-1, 4, 10).all(axis=1).any(axis=1).mean() > 0.985


@PARAMETRIZE_USE_NUMPY
def test_handles_edge_case_rows_and_uses_python_udfs_only_with_numpy(
    documents, monkeypatch, use_numpy
):
    plans, original_write = [], scratch._write

    def write_and_capture_plan(df, scope):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df, scope)

    monkeypatch.setattr(scratch, "_write", write_and_capture_plan)
    long_line = " ".join(generate_random_words(Random(16), 40_000))
    rows = [
        (None, "menu"),
        (1, None),
        (2, ""),
        *[(3, "a\n\n menu\r\n \na")] * 2,
        (4, "a"),
    ]
    rows += [(5, long_line), (6, f"{long_line}!\nb" + "\nmenu" * 20_000)]
    deduplicated_df = line_dedup.dedup_lines(documents(rows), use_numpy=use_numpy)
    assert collect_sorted_rows(
        deduplicated_df.select("doc_id", "text", "n_lines", "removed_lines", "node")
    ) == [
        (None, "menu", 1, [], "theirs"),
        (1, None, 0, [], "theirs"),
        (2, "", 1, [], "theirs"),
        *[(3, "a\n\n ", 5, [2, 4], "theirs")] * 2,
        (4, "", 1, [0], "theirs"),
        (5, long_line, 1, [], "theirs"),
        (6, "b", 20_002, [0, *range(2, 20_002)], "theirs"),
    ]
    assert bool(re.search("EvalPython|InPandas|InArrow", "".join(plans))) == use_numpy
    assert not re.search("Cartesian|NestedLoop", "".join(plans))


def test_scan_count_per_write_is_bounded(documents, monkeypatch):
    scan_counts, original_write = [], scratch._write

    def write_and_count_scans(df, scope):
        scan_counts.append(df._jdf.queryExecution().sparkPlan().collectLeaves().size())
        return original_write(df, scope)

    monkeypatch.setattr(scratch, "_write", write_and_count_scans)
    line = " ".join(generate_random_words(Random(17), 50))
    deduplicated_df = line_dedup.dedup_lines(documents([line, f"{line}!"]))
    assert collect_by_key(deduplicated_df, "doc_id", "text") == {0: line, 1: ""}
    assert max(scan_counts) <= 6


@pytest.mark.parametrize("shingler", [BuiltInShingler(8), NumpyShingler(8)])
def test_contrast_computes_exact_symmetric_difference_with_two_set_operations(
    spark, shingler
):
    lines = [
        "a",
        "a" * 30,
        "abc" * 9,
        "abc" * 9 + "é漢😀",
        "😀" + "cab" * 5,
        "quite another line",
    ]
    pairs_df = spark.createDataFrame(
        [(node_id, *pair) for node_id, pair in enumerate(product(lines, lines))],
        "node long, item string, pivot_item string",
    )
    result_df = shingler.contrast(pairs_df).selectExpr(
        "node", "size", "pivot_size", "size(elements)"
    )
    assert collect_sorted_rows(result_df) == [
        (node_id, len(shingles), len(pivot_shingles), len(shingles ^ pivot_shingles))
        for node_id, (shingles, pivot_shingles) in enumerate(
            product(map(make_char_shingles, lines), repeat=2)
        )
    ]
    plan = result_df._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"array_(?:distinct|except|union|intersect)\(", plan)) == 2


def test_lines_without_duplicates_or_candidates_are_not_reshuffled(
    spark, documents, monkeypatch
):
    written_dfs, original_write = [], scratch._write

    def write_and_capture_df(df, scope):
        written_dfs.append(df)
        df.collect()
        return original_write(df, scope)

    monkeypatch.setattr(scratch, "_write", write_and_capture_df)
    lines_df = line_dedup._explode_lines(
        documents([f"line {n}" for n in range(300)] + ["line 7"])
    )
    banded_df = lines_df.select(
        "node", (lines_df.line == "line 7").alias("is_repeated")
    )
    candidates_df = line_dedup._find_candidate_lines(
        lines_df, banded_df, lines_df.where("line = 'line 9'")
    )
    assert sorted(row.line or "" for row in candidates_df.collect()) == [
        "",
        "",
        "line 9",
    ]
    shuffle_stages = (
        written_dfs[-1]
        ._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .plan()
        .collectLeaves()
    )
    row_counts = [
        shuffle_stages.apply(side).getRuntimeStatistics().rowCount().get()
        for side in (0, 1)
    ]
    assert sorted(int(str(row_count)) for row_count in row_counts) == [2, 3]


@PARAMETRIZE_USE_NUMPY
def test_empty_input_returns_no_rows(documents, use_numpy):
    assert (
        collect_rows(line_dedup.dedup_lines(documents([]), use_numpy=use_numpy)) == []
    )
