"""Detect and remove benchmark passages in training documents.

The normalized benchmark items are indexed in a generalized suffix automaton. Each task streams its
documents' words through it, so the corpus is never shuffled and the cost per word is independent
of the items.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, octet_length, struct

from logsentry.llm import batches
from logsentry.llm.batches import (
    ASCII_NON_ALPHANUMERIC,
    LARGE_BATCH_SIZE,
    WordBatch,
    batch_udf,
    split_words,
)
from logsentry.llm.corpus import text_or_empty
from logsentry.llm.suffix_automaton import SuffixAutomaton
from logsentry.sources.scratch import stage

RESULT_COLUMNS = ("n_words", "n_hit", "hit_spans", "item_ids", "clean_text")

_WORD_PATTERN = re.compile(f"[^{re.escape(ASCII_NON_ALPHANUMERIC.decode())}]+")
_RESULT_SCHEMA = (
    "n_words long, n_hit long, hit_spans array<struct<start: long, stop: long>>, "
    "item_ids array<string>, clean_text string"
)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    chars_per_pass: int = 1 << 21,
) -> DataFrame:
    """Match documents against a benchmark of `(item_id, text)` rows and add RESULT_COLUMNS.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased.
    A word sequence that also occurs in an item is a hit if it has at least `min_words` words or
    covers at least the fraction `min_coverage` of that item. `hit_spans` holds half-open ranges of
    word indices, `item_ids` the sorted distinct ids of the matched items as strings, and
    `clean_text` the text with the spans removed.

    Each automaton holds at most `chars_per_pass` characters of items, or a single longer item.
    Larger benchmarks are sharded across several automata, with the same result. Tasks write those
    to the shared scratch directory, which must be readable by Arrow. The documents are read once
    in either case.

    Null and empty texts, in either input, have no words and are left unchanged. A null item id is
    treated as ''. Duplicate documents each get an output row, and duplicate items count once. An
    empty benchmark produces no hits, and empty input returns no rows.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be positive, and min_coverage above 0 and at most 1"
        )
    get_scanners = _build_scanners(benchmark, min_words, min_coverage, chars_per_pass)

    def scan_batch(texts: pa.Array) -> list[dict]:
        words = split_words(texts, ASCII_NON_ALPHANUMERIC)
        results = [
            {"n_words": n_words, "n_hit": 0, "hit_spans": [], "item_ids": []}
            for n_words in np.diff(words.bounds).tolist()
        ]
        for scanner in get_scanners():
            scanner.add_hits(texts, words, results)
        return results

    scan_result = batch_udf(scan_batch, _RESULT_SCHEMA, LARGE_BATCH_SIZE)(
        text_or_empty()
    )
    scanned = documents.drop(*RESULT_COLUMNS).select(
        struct("*").alias("row"), scan_result.alias("found")
    )
    clean_text = coalesce("found.clean_text", "row.text").alias("clean_text")
    return scanned.select(
        "row.*", *(f"found.{name}" for name in RESULT_COLUMNS[:-1]), clean_text
    )


def _build_scanners(
    benchmark: DataFrame, min_words: int, min_coverage: float, max_shard_size: int
) -> Callable[[], Iterable["_Scanner"]]:
    """Build one scanner per shard of items and return a function that loads them in a task."""
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items = benchmark.select(item_id, text_or_empty().alias("text"))
    total_size = (
        items.agg(F.sum(octet_length(concat("item_id", "text")) + 1)).first()[0] or 1
    )

    def build_scanner(shard: pa.RecordBatch) -> dict:
        return {
            "scanner": [cloudpickle.dumps(_Scanner(shard, min_words, min_coverage))]
        }

    sharded_items = items.repartition(ceil(total_size / max_shard_size))
    scanners = batches.map_batches(
        sharded_items, build_scanner, "scanner binary", max_shard_size
    )
    if total_size > max_shard_size:
        files = stage(scanners).inputFiles()
        return lambda: _load_scanners(files)
    # A single shard is shipped in the task closure and deserialized once per task, not per batch.
    serialized = [row.scanner for row in scanners.collect()]
    cache = []

    def get_cached_scanners() -> list[_Scanner]:
        if not cache:
            cache.extend(map(cloudpickle.loads, serialized))
        return cache

    return get_cached_scanners


def _load_scanners(files: list[str]) -> Iterator["_Scanner"]:
    for filesystem, path in map(FileSystem.from_uri, files):
        with filesystem.open_input_file(path) as file:
            for batch in pq.ParquetFile(file).iter_batches(1):
                yield cloudpickle.loads(batch["scanner"][0].as_py())


class _Scanner:
    """Matches texts against one shard of items and merges the hits with those of other shards."""

    def __init__(
        self, items: pa.RecordBatch, min_words: int, min_coverage: float
    ) -> None:
        self._item_ids = items["item_id"].to_pylist()
        words = split_words(items["text"], ASCII_NON_ALPHANUMERIC)
        encoded = words.values.dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        sequences = [
            word_ids[start:stop].tolist()
            for start, stop in zip(words.bounds, words.bounds[1:])
        ]
        window_sizes = [
            min(min_words, ceil(min_coverage * len(sequence))) for sequence in sequences
        ]
        self._vocabulary = encoded.dictionary
        self._shortest_window = min(filter(None, window_sizes), default=1)
        self._automaton = SuffixAutomaton(sequences, window_sizes)

    def add_hits(self, texts: pa.Array, words: WordBatch, results: list[dict]) -> None:
        word_ids = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        for row, result in enumerate(results):
            doc_word_ids = word_ids[words.bounds[row] : words.bounds[row + 1]]
            is_hit, item_ids = self._hits(doc_word_ids)
            if item_ids:
                for span in result["hit_spans"]:
                    is_hit[span["start"] : span["stop"]] = True
                spans = _find_true_runs(is_hit).tolist()
                result["n_hit"] = int(is_hit.sum())
                result["hit_spans"] = [
                    {"start": start, "stop": stop} for start, stop in spans
                ]
                result["item_ids"] = sorted({*result["item_ids"], *item_ids})
                result["clean_text"] = _remove_spans(texts[row].as_py(), spans)

    def _hits(self, word_ids: np.ndarray) -> tuple[np.ndarray, set[str]]:
        is_hit = np.zeros(len(word_ids), bool)
        item_ids = set()
        width_cache = {}
        # Out-of-vocabulary words reset the automaton, so runs between them are matched separately.
        runs = _find_true_runs(word_ids >= 0)
        is_long_enough = runs[:, 1] - runs[:, 0] >= self._shortest_window
        for start, stop in runs[is_long_enough].tolist():
            for end, state, length in self._automaton.matches(
                word_ids[start:stop].tolist()
            ):
                if (state, length) not in width_cache:
                    width_cache[state, length], item_indices = (
                        self._automaton.windows_ending(state, length)
                    )
                    item_ids.update(self._item_ids[index] for index in item_indices)
                is_hit[start + end - width_cache[state, length] : start + end] = True
        return is_hit, item_ids


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and stop index of each run of true values."""
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)


def _remove_spans(text: str, spans: list[list[int]]) -> str:
    word_spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
    cut_points = [
        offset
        for start, stop in spans
        for offset in (word_spans[start][0], word_spans[stop - 1][1])
    ]
    boundaries = [0, *cut_points, len(text)]
    return "".join(
        text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )
