"""Key-based operations on wide rows that use a Bloom filter to shuffle only candidate rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# The Bloom filter has at most 2 ** _WORD_BITS 64-bit words, regardless of the number of keys.
_WORD_BITS = 19
_BITS_PER_KEY = 3


def split_by_candidate_keys(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be in `keys_df` and rows whose key definitely is not.

    The columns of `keys_df` form the key and must have the same types in `df`. The keys are
    broadcast as a bounded-size Bloom filter, so false positives increase beyond a few million keys.
    """
    key_hash = xxhash64(*keys_df.columns)
    one = lit(1).cast("long")
    word_index = shiftrightunsigned(key_hash, 64 - _WORD_BITS)
    offsets = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bit_masks = (call_function("shiftleft", one, offset) for offset in offsets)
    key_mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bit_masks)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    probed_df = df.join(broadcast(bloom_df), word_index == col("_word"), "left")
    may_match = col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    return tuple(
        probed_df.filter(cond).drop("_word", "_bits")
        for cond in (may_match, ~may_match)
    )


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row per key, like `dropDuplicates`, but shuffle only candidate duplicates.

    Scans the key columns of `df` once and the full rows twice.
    """
    key_counts = df.groupBy(*key).agg(count("*").alias("_copies"))
    candidate_df, unique_df = split_by_candidate_keys(
        df, key_counts.filter("_copies > 1").select(*key)
    )
    return unique_df.union(candidate_df.dropDuplicates(list(key)))
