"""Tests for key-based operations that avoid shuffling unaffected rows. All log lines are synthetic."""

import re

import pytest
from pyspark.sql.functions import col, lit, nullif

from logsentry.plans.store.ingest import log_store_merge
from logsentry.sources import keys
from logsentry.sources.tables import Table
from tests.support import logs
from tests.support.results import collect_by_key, get_final_plan, collect_sorted_rows

BYTES_PER_UNIT = {"B": 1, "KiB": 1 << 10, "MiB": 1 << 20, "GiB": 1 << 30}


@pytest.mark.parametrize("word_bits", [1, 19])
def test_removes_duplicates_regardless_of_filter_saturation(
    spark, monkeypatch, word_bits
):
    monkeypatch.setattr(keys, "_WORD_BITS", word_bits)
    df = spark.range(1_030).select(nullif(col("id") % 1_000, lit(0)).alias("key"))
    expected = [(key or None,) for key in range(1_000)]
    assert collect_sorted_rows(keys.deduplicate_by_key(df, ["key"])) == expected


@pytest.mark.parametrize("word_bits", [1, 19])
def test_compaction_keeps_latest_row_per_key(spark, output, monkeypatch, word_bits):
    monkeypatch.setattr(keys, "_WORD_BITS", word_bits)
    table = output.table("numbers", ["id"])
    expected = {}
    for value, id_range in enumerate([(0, 500), (480, 520), (490, 510)]):
        table.upsert(spark.range(*id_range).withColumn("value", lit(value)))
        expected |= dict.fromkeys(range(*id_range), value)
    table.compact()
    assert collect_by_key(table.read()) == expected
    assert "Join" not in get_final_plan(table.read())


def test_merge_shuffles_small_fraction_of_document_bytes(
    spark, make_store, monkeypatch, capsys
):
    n_documents, message = 1_000, "x" * 4_000
    hits = [logs.line(f"k{n}", n, message) for n in range(n_documents)]
    exported_hits = [logs.line(key, 0, "new", host="b") for key in ("k1", "fresh")]
    exported_hits = [
        {name: hit[name] for name in hit if name != "indexed_at"}
        for hit in exported_hits
    ]
    pages = [logs.make_search_page(1, logs.make_search_response(exported_hits))]
    data_dir = make_store(filebeat_hits=[*hits, hits[2]], search_pages=pages)
    written_dfs, original_write = [], Table._write
    monkeypatch.setattr(
        Table,
        "_write",
        lambda *args: written_dfs.append(args[1]) or original_write(*args),
    )

    outcomes = collect_by_key(log_store_merge(spark, data_dir), "event_key", "outcome")
    default_outcomes = {hit["_id"]: "kept" for hit in hits}
    assert outcomes == default_outcomes | {"k1": "replaced", "fresh": "inserted"}
    for df in written_dfs:
        get_final_plan(df)
        df.explain("formatted")
    shuffle_sizes = re.findall(
        r"ShuffleQueryStage.*sizeInBytes=([\d.]+) (\w+)", capsys.readouterr().out
    )
    assert (
        0
        < sum(float(size) * BYTES_PER_UNIT[unit] for size, unit in shuffle_sizes)
        < n_documents * len(message) / 4
    )
