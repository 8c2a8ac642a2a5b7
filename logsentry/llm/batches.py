"""Helpers for running NumPy code over text inside Spark tasks, in size-limited Arrow batches."""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Small batches fit in the CPU cache. Large ones are faster when words are deduplicated per batch.
SMALL_BATCH_SIZE = 1 << 19
LARGE_BATCH_SIZE = 1 << 22

_ARROW_MAX_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_bytes() -> None:
    """Cap the Arrow batches sent to Python at twice LARGE_BATCH_SIZE, unless already configured."""
    conf = SparkSession.active().conf
    if conf.get(_ARROW_MAX_BYTES_KEY, None) is None:
        conf.set(_ARROW_MAX_BYTES_KEY, 2 * LARGE_BATCH_SIZE)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size up to `limit`. Larger items get their own slice."""
    offsets = lengths_to_offsets(sizes + 1)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, object]],
    schema: str,
    batch_size: int = SMALL_BATCH_SIZE,
    sized_by: str = "text",
) -> DataFrame:
    """Apply `func` to size-limited batches. It returns named columns with any number of rows."""
    limit_arrow_batch_bytes()
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(value_lengths(batch[sized_by]), batch_size):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), arrow_schema)

    return df.mapInArrow(run, schema)


def batch_udf(
    func: Callable[..., object], return_type: str, batch_size: int = SMALL_BATCH_SIZE
) -> Callable[..., Column]:
    """Create an Arrow UDF whose batches are sized by its first argument, a string or an array."""
    limit_arrow_batch_bytes()
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def run(*columns: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(*(column[row_slice] for column in columns)), arrow_type)
            for row_slice in slice_by_size(value_lengths(columns[0]), batch_size)
        ]
        return pa.concat_arrays(chunks or [pa.array([], arrow_type)])

    # Mark as nondeterministic so the optimizer does not duplicate the call in downstream filters.
    return arrow_udf(run, spark_type).asNondeterministic()


def value_lengths(column: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list; 0 for null."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return length_fn(column).fill_null(0).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 if it is empty. Unsigned integers wrap on overflow."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `np.unique` for integers."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, a bijective mixing function on 64-bit integers."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def unpack_strings(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and the offsets of an array of non-null strings."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def pack_strings(
    data: bytes, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets. The inverse of `unpack_strings`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def unpack_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the offsets of numeric lists. Null lists count as empty."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(value_lengths(lists))


def pack_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. The inverse of `unpack_lists`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_python_strings(strings: pa.Array) -> list[str]:
    """Convert to a Python list like `to_pylist`, without creating an Arrow scalar per value."""
    return strings.to_numpy(zero_copy_only=False).tolist()


class WordBatch(NamedTuple):
    """The words of a batch, in order. The words of text i are `values[bounds[i] : bounds[i + 1]]`."""

    values: pa.Array
    bounds: np.ndarray


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = True
) -> WordBatch:
    """Split texts into words on the given ASCII separators, lowercasing A-Z by default."""
    data, offsets = unpack_strings(texts)
    is_word_byte = np.frombuffer(
        data.translate(bytes(c not in separators for c in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(is_word_byte[:-1], is_word_byte[1:], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    word_bytes = data.translate(
        bytes(range(256)).lower() if lower else None, separators
    )
    return WordBatch(
        pack_strings(word_bytes, lengths_to_offsets(stops - starts)),
        np.searchsorted(starts, offsets),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word, processing it in 8-byte blocks."""
    data, offsets = unpack_strings(words)
    lengths = np.diff(offsets)
    block_offsets = lengths_to_offsets((lengths + 7) >> 3)
    word_indices = segment_ids(block_offsets)
    byte_positions = segment_positions(block_offsets) << 3
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    excess_bits = np.maximum(byte_positions + 8 - lengths[word_indices], 0) << 3
    blocks = uint64_view[offsets[word_indices] + byte_positions] << excess_bits.view(
        np.uint64
    )
    block_hashes = splitmix64(splitmix64(blocks) + byte_positions.view(np.uint64))
    return splitmix64(
        segment_sums(block_hashes, block_offsets) + lengths.view(np.uint64)
    )


def hash_ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Hash the n-gram starting at each word, truncating it at the end of its text."""
    words_remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(word_hashes)
    )
    ngram_hashes = word_hashes.copy()
    for step in range(1, ngram_size):
        ngram_hashes *= np.uint64(0x9E3779B97F4A7C15)
        ngram_hashes[:-step] += word_hashes[step:] * (words_remaining[:-step] > step)
    return splitmix64(ngram_hashes)
