"""Token ids as raw binary shards, with a minimal perfect hash index for lookups by key.

A store is a directory containing:

- `shard-*.bin`: little-endian unsigned token ids, 16-bit if the vocabulary fits and 32-bit
  otherwise. In manifest order, the shards hold all documents sorted by `doc_id` and can be
  memory-mapped by a trainer.
- `index-*.bin`: one file per hash partition of the keys, holding the perfect hash pilots followed
  by one SLOT_DTYPE record per key. Each slot stores a fingerprint to detect missing keys.
- `manifest.json`: lists the committed files. It is written last, and every task attempt writes to
  a unique file name, so failed or retried tasks cannot corrupt a store.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate
from math import ceil
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, lit, octet_length, sequence

from logsentry.llm import batches, perfect_hash
from logsentry.llm.corpus import select_texts
from logsentry.llm.subwords import SubwordEncoder
from logsentry.sources.files import Folder
from logsentry.sources.scratch import stage, staging_scope

MANIFEST_FILE = "manifest.json"
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<u8"), ("shard", "<u4"), ("n_tokens", "<u4")]
)

_KEY_SCHEMA = "doc_id long, copy_no long"
_LOCATION_SCHEMA = "shard int, offset long, n_tokens long"


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store. `shards` and `index` list each file with its token or key count."""

    folder: str
    id_type: str
    shards: list[tuple[str | None, int]]
    index: list[tuple[str | None, int]]

    def get(self, doc_id: int | None, copy_no: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if missing. Uses three small reads, no Spark job."""
        key = _compute_fingerprints(pa.array([doc_id], pa.int64()), np.array([copy_no]))
        file_name, n_keys = self.index[int(key[0]) % len(self.index)]
        if not n_keys:
            return None
        with _open_file(self.folder, file_name) as file:
            pilot_size = perfect_hash.PILOT_DTYPE.itemsize
            bucket = perfect_hash.bucket_indices(key, n_keys)
            pilot = _read(file, perfect_hash.PILOT_DTYPE, pilot_size * bucket[0], 1)
            slot_offset = (
                SLOT_DTYPE.itemsize * perfect_hash.slot_indices(key, pilot, n_keys)[0]
            )
            slot = _read(
                file,
                SLOT_DTYPE,
                pilot_size * perfect_hash.bucket_count(n_keys) + slot_offset,
                1,
            )[0]
        if slot["fingerprint"] != key[0]:
            return None
        return self._read_ids(slot["shard"], slot["offset"], slot["n_tokens"])

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Fetch documents in bulk by `doc_id`, returning `(doc_id, start, payload)`.

        `start` is the document's token offset across all shards, and `payload` holds its token ids
        as little-endian unsigned 32-bit integers. A `doc_id` requested n times returns its first n
        stored rows. Missing ids return no row.
        """
        lookup_keys = keys.groupBy(col("doc_id").cast("long").alias("doc_id")).count()
        lookup_keys = lookup_keys.select(
            "doc_id", explode(sequence(lit(0), col("count") - 1)).alias("copy_no")
        )
        locations = _group_by_index_partition(
            lookup_keys, len(self.index)
        ).applyInArrow(
            lambda partition: self._locate(partition),
            f"{_KEY_SCHEMA}, {_LOCATION_SCHEMA}",
        )
        sorted_locations = locations.repartition(
            len(self.shards), "shard"
        ).sortWithinPartitions("shard", "offset")
        return sorted_locations.mapInArrow(
            lambda location_batches: self._fetch(location_batches),
            "doc_id long, start long, payload binary",
        )

    def _locate(self, lookup_keys: pa.Table) -> pa.Table:
        file_name, n_keys = self.index[lookup_keys["part"][0].as_py()]
        keys = lookup_keys["fingerprint"].to_numpy().view(np.uint64)
        slots = np.zeros(len(keys), SLOT_DTYPE)
        found = np.zeros(len(keys), bool)
        if n_keys:
            with _open_file(self.folder, file_name) as file:
                pilots = _read(
                    file, perfect_hash.PILOT_DTYPE, 0, perfect_hash.bucket_count(n_keys)
                )
                slots = _read(file, SLOT_DTYPE, pilots.nbytes, n_keys)[
                    _lookup_slots(keys, pilots, n_keys)
                ]
            found = slots["fingerprint"] == keys
        columns = {
            "doc_id": lookup_keys["doc_id"],
            "copy_no": lookup_keys["copy_no"],
            "shard": slots["shard"].astype(np.int32),
            "offset": slots["offset"].astype(np.int64),
            "n_tokens": slots["n_tokens"].astype(np.int64),
        }
        return pa.table(columns).filter(found)

    def _fetch(
        self, location_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard_starts = np.array([0, *accumulate(size for _, size in self.shards)])
        for batch in location_batches:
            for span in batches.slice_by_size(
                batch["n_tokens"].to_numpy(), batches.SMALL_BATCH_SIZE
            ):
                shards, offsets, sizes = (
                    batch[name][span].to_numpy()
                    for name in ("shard", "offset", "n_tokens")
                )
                # Coalesce contiguous documents in a shard into a single read.
                is_contiguous = (shards[1:] == shards[:-1]) & (
                    offsets[1:] == (offsets + sizes)[:-1]
                )
                run_starts = np.flatnonzero(np.r_[True, ~is_contiguous])
                reads = zip(
                    shards[run_starts],
                    offsets[run_starts],
                    np.add.reduceat(sizes, run_starts),
                )
                token_ids = np.concatenate(
                    [self._read_ids(*read) for read in reads]
                ).astype("<u4")
                byte_offsets = token_ids.itemsize * batches.lengths_to_offsets(sizes)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][span],
                        "start": shard_starts[shards] + offsets,
                        "payload": batches.pack_strings(
                            token_ids.tobytes(), byte_offsets, pa.binary()
                        ),
                    }
                )

    def _read_ids(self, shard: int, offset: int, count: int) -> np.ndarray:
        dtype = np.dtype(self.id_type)
        with _open_file(self.folder, self.shards[shard][0]) as file:
            return _read(file, dtype, dtype.itemsize * int(offset), count)


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    text_bytes_per_shard: int = 1 << 30,
    keys_per_index_file: int = 1 << 20,
) -> TokenStore:
    """Tokenize each document, append `end_id`, and write a new store to `folder`.

    The folder must be accessible from all executors through an Arrow file system. Null or empty
    text is stored as just `end_id`. Rows with a duplicate `doc_id` are all stored, sorted by text
    and numbered from 0 in `copy_no`; null ids sort first. Empty input produces an empty store.
    Raises FileExistsError if the folder already contains a store.
    """
    spark = documents.sparkSession
    texts = select_texts(documents)
    store_dir = Folder(spark, folder)
    if MANIFEST_FILE in store_dir.names():
        raise FileExistsError(f"{folder} already holds a token store")
    uri = store_dir.uri()
    encoder = SubwordEncoder(tokenizer_path)
    id_type = "<u2" if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else "<u4"
    n_rows, n_bytes = texts.agg(F.count("*"), F.sum(octet_length("text") + 1)).first()
    parallelism = spark.sparkContext.defaultParallelism
    n_shards = max(parallelism, ceil((n_bytes or 0) / text_bytes_per_shard))
    n_partitions = max(parallelism, ceil(n_rows / keys_per_index_file))
    batches.limit_arrow_batch_bytes()
    with staging_scope():
        locations = stage(
            texts.repartitionByRange(n_shards, "doc_id")
            .sortWithinPartitions("doc_id", "text")
            .mapInArrow(
                lambda sorted_batches: _write_shard(
                    sorted_batches, uri, encoder, id_type, end_id
                ),
                f"{_KEY_SCHEMA}, {_LOCATION_SCHEMA}, file string",
            )
        )
        shards = locations.groupBy("shard", "file").agg(F.sum("n_tokens"))
        index = _group_by_index_partition(
            locations.drop("file"), n_partitions
        ).applyInArrow(
            lambda partition: _write_index(partition, uri),
            "part int, file string, n_keys long",
        )
        store = TokenStore(
            uri,
            id_type,
            _build_file_list(shards),
            _build_file_list(index, n_partitions),
        )
    store_dir.publish_text(MANIFEST_FILE, json.dumps(asdict(store)))
    return store


def open_token_store(spark: SparkSession, folder: str) -> TokenStore:
    """Open a store written by `write_token_store`."""
    store_dir = Folder(spark, folder)
    return TokenStore(
        **{**json.loads(store_dir.read_text(MANIFEST_FILE)), "folder": store_dir.uri()}
    )


def _build_file_list(
    files: DataFrame, min_length: int = 1
) -> list[tuple[str | None, int]]:
    """Collect (partition id, name, size) rows into a list indexed by partition id."""
    files_by_partition = {
        partition_id: (name, size) for partition_id, name, size in files.collect()
    }
    length = max(min_length, 1 + max(files_by_partition, default=0))
    return [
        files_by_partition.get(partition_id, (None, 0))
        for partition_id in range(length)
    ]


def _write_shard(
    sorted_batches: Iterator[pa.RecordBatch],
    uri: str,
    encoder: SubwordEncoder,
    id_type: str,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    file_name = f"shard-{shard:06d}-{uuid4().hex}.bin"
    tokens_written, prev_doc_id, copy_no = 0, None, -1
    with _create_file(uri, file_name) as file:
        for batch in sorted_batches:
            for span in batches.slice_by_size(
                batches.value_lengths(batch["text"]), batches.LARGE_BATCH_SIZE
            ):
                token_ids, offsets = encoder(batch["text"][span])
                file.write(
                    np.insert(token_ids.astype(id_type), offsets[1:], end_id).tobytes()
                )
                offsets = tokens_written + offsets + np.arange(len(offsets))
                tokens_written, copy_numbers = offsets[-1], []
                for doc_id in batch["doc_id"][span].to_pylist():
                    prev_doc_id, copy_no = doc_id, (
                        copy_no + 1 if doc_id == prev_doc_id else 0
                    )
                    copy_numbers.append(copy_no)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][span],
                        "copy_no": copy_numbers,
                        "shard": np.full(len(copy_numbers), shard, np.int32),
                        "offset": offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "file": pa.repeat(file_name, len(copy_numbers)),
                    }
                )


def _write_index(locations: pa.Table, uri: str) -> pa.Table:
    keys = locations["fingerprint"].to_numpy().view(np.uint64)
    pilots = perfect_hash.find_pilots(keys)
    slots = np.zeros(len(keys), SLOT_DTYPE)
    slot_indices = _lookup_slots(keys, pilots, len(keys))
    for field in SLOT_DTYPE.names:
        slots[field][slot_indices] = (
            locations[field].to_numpy().astype(SLOT_DTYPE[field])
        )
    file_name = f"index-{locations['part'][0].as_py():06d}-{uuid4().hex}.bin"
    with _create_file(uri, file_name) as file:
        file.write(pilots.tobytes() + slots.tobytes())
    return pa.table(
        {"part": locations["part"][:1], "file": [file_name], "n_keys": [len(keys)]}
    )


def _group_by_index_partition(df: DataFrame, n_partitions: int) -> GroupedData:
    """Add each key's `fingerprint` and group the rows by index partition."""

    @arrow_udf("fingerprint long, part int")
    def hash_keys(doc_ids: pa.Array, copy_numbers: pa.Array) -> pa.Array:
        keys = _compute_fingerprints(doc_ids, copy_numbers.to_numpy())
        columns = [
            keys.view(np.int64),
            (keys % np.uint64(n_partitions)).astype(np.int32),
        ]
        return pa.StructArray.from_arrays(columns, ["fingerprint", "part"])

    with_hashes = df.withColumn("hashed", hash_keys("doc_id", "copy_no"))
    return with_hashes.select(*df.columns, "hashed.*").groupBy("part")


def _compute_fingerprints(doc_ids: pa.Array, copy_numbers: np.ndarray) -> np.ndarray:
    """Hash keys to 64 bits. The hash is injective for a given copy number, so ids never collide."""
    salt = 2 * copy_numbers + doc_ids.is_null().to_numpy(zero_copy_only=False)
    return batches.splitmix64(
        batches.splitmix64(doc_ids.fill_null(0).to_numpy()) + salt.astype(np.uint64)
    )


def _lookup_slots(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    return perfect_hash.slot_indices(
        keys, pilots[perfect_hash.bucket_indices(keys, n_keys)], n_keys
    )


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _create_file(uri: str, name: str) -> pa.NativeFile:
    fs, path = _resolve_file_system(uri)
    fs.create_dir(path)
    return fs.open_output_stream(f"{path}/{name}")


def _open_file(uri: str, name: str) -> pa.NativeFile:
    fs, path = _resolve_file_system(uri)
    return fs.open_input_file(f"{path}/{name}")


def _read(
    file: pa.NativeFile, dtype: np.dtype, byte_offset: int, count: int
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(dtype.itemsize * int(count), int(byte_offset)), dtype, int(count)
    )
