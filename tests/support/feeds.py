"""Helpers that simulate a log shipper by writing input data one file at a time."""

import os
import time
from pathlib import Path
from random import Random

from tests.support.logs import MODEL_TABLES, write_table

STREAMED_TABLES = ("winlogbeat_hits", "filebeat_hits", "search_pages")


class FileStreamFeed:
    """A file stream source directory where each batch appends one file per streamed table."""

    def __init__(self, folder):
        self.path = str(folder)
        self._delivered = 0
        self._began = time.time() - 1_000
        for name, rows in MODEL_TABLES.items():
            write_table(Path(folder, f"{name}.parquet"), name, rows)
        for name in STREAMED_TABLES:
            Path(folder, f"{name}.parquet").mkdir()

    def deliver(self, **tables):
        """Atomically add a file to each given table, with a later mtime than all earlier files."""
        self._delivered += 1
        for name, rows in tables.items():
            temp_path = Path(self.path, f"{name}.parquet", ".incoming")
            write_table(temp_path, name, rows)
            os.utime(temp_path, (self._began + self._delivered,) * 2)
            temp_path.rename(temp_path.with_name(f"{self._delivered}.parquet"))


def split_by_arrival_order(tables, num_batches):
    """Split the streamed tables into batches of whole 5-second buckets, in arrival order.

    The Winlogbeat and Filebeat tables share the same batch boundaries.
    """
    batches = [{name: [] for name in STREAMED_TABLES} for _ in range(num_batches)]
    for arrival_col, names in {
        "indexed_at": STREAMED_TABLES[:2],
        "fetched_at": STREAMED_TABLES[2:],
    }.items():
        rows = [
            (r[arrival_col].timestamp() // 5, name, r)
            for name in names
            for r in tables[name]
        ]
        ranks = {
            bucket: rank
            for rank, bucket in enumerate(sorted(bucket for bucket, *_ in rows))
        }
        for bucket, name, row in rows:
            batches[ranks[bucket] * num_batches // len(rows)][name].append(row)
    return batches


def split_randomly(tables, num_batches):
    """Split the streamed tables into random batches, so duplicates can land in different batches."""
    random = Random(8)
    batches = [{} for _ in range(num_batches)]
    for name in STREAMED_TABLES:
        for row in tables[name]:
            random.choice(batches).setdefault(name, []).append(row)
    return batches
