"""Character shingles of lines and their MinHash signatures, in built-in functions or in NumPy.

Signatures use one-permutation hashing with optimal densification (Shrivastava, 2017). A shingle's
hash puts it into one of the signature's bins, and each bin keeps its least hash. An empty bin takes
the value of the first filled one in its own fixed random order.

A line shorter than a shingle is one shingle. The two shinglers hash differently, so they can miss
different pairs, but they give the same similarities.
"""

from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    array_union,
    coalesce,
    col,
    concat,
    encode,
    explode,
    explode_outer,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from logsentry.llm import batches
from logsentry.llm.linking import with_symmetric_difference

# Lines are sliced as UTF-32, where any character can be reached without reading those before it.
_BYTES_PER_CHAR = 4
# A power of two. More shingles in a row spare updates of the aggregate, but every bin that the row
# touches looks at them all, and the generated code soon grows too long to be optimised.
_SHINGLES_PER_ROW = 4
# The bits of a hash above these name its bin.
_BIN_BITS = 52
# All but the shortest lines fill a bin from its first so many choices.
_INITIAL_BIN_PROBES = 8
# Stands between the hashes of two lines. A shingle has this hash no more often than any other.
_SEPARATOR = 0


@dataclass(frozen=True)
class BuiltInShingler:
    """Shingles of `width` characters, with no Python on the executors."""

    width: int

    def as_set(self, rows: DataFrame, name: str) -> DataFrame:
        """Replace a column of lines by their distinct shingle hashes."""
        return _with_column_evaluated_once(
            self._as_hashes(rows, name), name, array_distinct(name)
        )

    def contrast(self, pairs: DataFrame) -> DataFrame:
        """`linking.contrast_sets` for pairs of lines.

        Neither line is made into a set first, which would double the hash tables built. A union
        keeps its order: the line's own set, the divider, then what only the pivot has.
        """
        pairs = self._as_hashes(self._as_hashes(pairs, "item"), "pivot_item")
        divider = lit(_SEPARATOR).cast("long")
        divided = array_union(concat("item", array(divider)), "pivot_item")
        pairs = pairs.withColumns(
            {"all": divided, "added": array_except("item", "pivot_item")}
        )
        pairs = pairs.withColumn("size", array_position("all", divider) - 1)
        lacking = F.slice("all", (col("size") + 2).cast("int"), F.size("all"))
        pivot_size = F.size("all") - 1 - F.size("added")
        return pairs.withColumns(
            {"pivot_size": pivot_size, "elements": concat("added", lacking)}
        )

    def signatures(self, lines: DataFrame, size: int) -> DataFrame:
        """Replace `line` by a `signature` of `size` values. The other columns must be a key."""
        key = lines.drop("line").columns
        names = [f"hash_{i}" for i in range(_SHINGLES_PER_ROW)]
        chars = lines.select(*key, _encode_utf32("line").alias("chars"))
        chars = chars.withColumn("last", self._last_start(col("chars")))
        starts = sequence(lit(1), "last", lit(_BYTES_PER_CHAR * _SHINGLES_PER_ROW))

        # Integer sums and products are avoided here: checking them for overflow is slow.
        def shingle_hash(place: int) -> Column:
            start = least(col("start").bitwiseOR(_BYTES_PER_CHAR * place), "last")
            shingle = col("chars").substr(start, lit(_BYTES_PER_CHAR * self.width))
            return shiftrightunsigned(xxhash64(shingle), 64 - _BIN_BITS)

        def binned(name: str) -> Column:
            number = coalesce(floor(col(name) * (size / (1 << _BIN_BITS))), lit(0))
            return shiftleft(number, _BIN_BITS).bitwiseOR(col(name))

        touched = " | ".join(
            f"shiftleft(1L, int({name} >> {_BIN_BITS}))" for name in names
        )
        hashes = (
            chars.withColumn("start", explode(starts))
            .withColumns(
                {name: shingle_hash(place) for place, name in enumerate(names)}
            )
            .withColumns({name: binned(name) for name in names})
            .withColumn("touched", expr(touched))
        )
        bins = []
        for number in range(size):
            # Flipping the bits of a bin's number puts its own hashes below all others.
            values = ", ".join(f"{name} ^ {number << _BIN_BITS}L" for name in names)
            is_touched = f"touched & shiftleft(1L, {number}) <> 0"
            bins.append(expr(f"min(least({values})) FILTER (WHERE {is_touched})"))
        sparse = hashes.groupBy(*key).agg(array(*bins).alias("bins"))
        signature = array(*map(_first_non_null_bin, _bin_probe_orders(size))).alias(
            "signature"
        )
        return _with_column_evaluated_once(sparse, "bins", col("bins")).select(
            *key, signature
        )

    def _as_hashes(self, rows: DataFrame, name: str) -> DataFrame:
        """Replace a column of lines by the hashes of their shingles, repeats included."""

        def hashes(chars: Column) -> Column:
            starts = sequence(lit(1), self._last_start(chars), lit(_BYTES_PER_CHAR))
            length = lit(_BYTES_PER_CHAR * self.width)
            return transform(
                starts, lambda start: xxhash64(chars.substr(start, length))
            )

        # Passing through a one-element array keeps the optimizer from repeating either step.
        return rows.withColumn(
            name, explode_outer(transform(array(_encode_utf32(name)), hashes))
        )

    def _last_start(self, chars: Column) -> Column:
        return greatest(F.length(chars) - (_BYTES_PER_CHAR * self.width - 1), lit(1))


@dataclass(frozen=True)
class NumpyShingler:
    """Shingles of `width` characters, hashed a batch of lines at a time."""

    width: int

    def as_set(self, rows: DataFrame, name: str) -> DataFrame:
        """Replace a column of lines by their distinct shingle hashes."""

        def sets(lines: pa.Array) -> pa.Array:
            hashes, bounds = self._hashes(lines)
            parts = [batches.distinct(part) for part in np.split(hashes, bounds[1:-1])]
            sizes = batches.lengths_to_offsets([len(part) for part in parts])
            return batches.pack_lists(np.concatenate(parts).view(np.int64), sizes)

        return rows.withColumn(
            name, batches.batch_udf(sets, "array<long>", 1 << 16)(name)
        )

    def contrast(self, pairs: DataFrame) -> DataFrame:
        """`linking.contrast_sets` for pairs of lines."""
        return with_symmetric_difference(
            self.as_set(self.as_set(pairs, "item"), "pivot_item")
        )

    def signatures(self, lines: DataFrame, size: int) -> DataFrame:
        """Replace `line` by a `signature` of `size` values."""
        orders = np.array(_bin_probe_orders(size))
        empty = size << _BIN_BITS

        def sign(batch: pa.Array) -> pa.Array:
            hashes, bounds = self._hashes(batch)
            hashes = (hashes >> np.uint64(64 - _BIN_BITS)).view(np.int64) * size
            starts = size * np.arange(len(batch) + 1)
            bins = np.full(size * len(batch), empty)
            places = np.repeat(starts[:-1], np.diff(bounds)) + (hashes >> _BIN_BITS)
            np.minimum.at(bins, places, hashes)
            dense = bins.copy()
            unfilled = np.flatnonzero(bins == empty)
            attempt = 1
            while len(unfilled):
                own = unfilled % size
                dense[unfilled] = bins[unfilled - own + orders[own, attempt]]
                unfilled = unfilled[dense[unfilled] == empty]
                attempt = attempt + 1
            return batches.pack_lists(dense, starts)

        signature = batches.batch_udf(sign, "array<long>", 1 << 16)("line")
        return lines.withColumn("signature", signature).drop("line")

    def _hashes(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all shingles, and each line's bounds. No line holds the padding."""
        padded = [
            line.ljust(self.width, "\n") for line in batches.to_python_strings(lines)
        ]
        chars = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        hashes = chars[: len(chars) - self.width + 1].copy()
        for step in range(1, self.width):
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes += chars[step : step + len(hashes)]
        lengths = np.array([len(line) for line in padded])
        crossing = np.cumsum(lengths)[:-1, None] - np.arange(1, self.width)
        return batches.splitmix64(
            np.delete(hashes, crossing)
        ), batches.lengths_to_offsets(lengths - self.width + 1)


Shingler = BuiltInShingler | NumpyShingler


def _encode_utf32(line: str) -> Column:
    """The line as UTF-32. Known not to be null, it spares a test at every use of every hash."""
    return coalesce(encode(line, "UTF-32"), lit(b""))


def _with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Set a column through a generator, which keeps the optimizer from repeating its work."""
    return rows.withColumn(name, explode_outer(array(value)))


def _first_non_null_bin(order: list[int]) -> Column:
    """The first of `bins` in that order that is not null."""
    likely = ", ".join(f"get(bins, {place})" for place in order[:_INITIAL_BIN_PROBES])
    rest = ", ".join(f"b[{place}]" for place in order[_INITIAL_BIN_PROBES:] or order)
    # A lambda is slow, but keeps the rest out of generated code, which would grow too long.
    return expr(f"coalesce({likely}, transform(array(bins), b -> coalesce({rest}))[0])")


def _bin_probe_orders(size: int) -> list[list[int]]:
    random = Random(0)
    return [[own, *random.sample(range(size), size)] for own in range(size)]
