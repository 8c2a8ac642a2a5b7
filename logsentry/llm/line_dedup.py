"""Exact and near-duplicate line removal across a corpus.

Exact duplicates are collapsed first. Each distinct line gets a MinHash signature of its character
shingles, lines that collide in an LSH band are verified by exact Jaccard similarity, and a
distributed union-find groups the verified edges into connected components. One line per component
is kept.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from logsentry.functions.text import any_of
from logsentry.llm.char_shingles import BuiltInShingler, NumpyShingler, Shingler
from logsentry.llm.corpus import join_on_document_key, document_key
from logsentry.llm.linking import CandidateVerifier, as_fraction
from logsentry.llm.tiles import find_edges_by_join, find_spanning_edges
from logsentry.session import session_settings
from logsentry.sources.keys import split_by_candidate_keys
from logsentry.sources.scratch import release_staged, stage, staged

_TRIM_CHARS = " \t\r"
_TILE_LINES = 128
_SAMPLING_DIVISOR = 64
_MAX_SKEWED_BUCKETS = 1 << 20
_SPARK_CONF = {
    # Staged tables are mostly hashes, for which Parquet would build dictionaries only to drop them.
    "parquet.enable.dictionary": "false",
    # The collected sets are small, so a task can hold many before falling back to sort aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "65536",
}


def dedup_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_chars: int = 8,
    bands: int = 10,
    band_rows: int = 4,
    use_numpy: bool = False,
) -> DataFrame:
    """Remove duplicate lines from `text` and add `n_lines` and `removed_lines`, keeping every row.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns. A
    line shorter than a shingle counts as one shingle. In each connected component, the first line
    of the document with the smallest id is kept; `removed_lines` lists the zero-based indices of
    the others. Lines and shingles are identified by 64-bit hashes.

    Lines of similarity s become candidates with probability 1 - (1 - s^band_rows)^bands: by
    default 99.5% at 0.8 and 99.94% at 0.85. More rows per band give fewer false positives.

    Only built-in Spark functions are used by default. With `use_numpy`, shingles are hashed and
    compared in Python on the executors, which is faster.

    Blank lines are always kept. A null text stays null and has no lines, and a text that loses all
    its lines becomes empty. Null ids sort first. Duplicate rows are treated as one document and get
    the same result. Empty input returns no rows.
    """
    shingler = (NumpyShingler if use_numpy else BuiltInShingler)(shingle_chars)
    verify_tiles = find_spanning_edges if use_numpy else find_edges_by_join
    with session_settings(documents.sparkSession, _SPARK_CONF):
        removals_df = _find_lines_to_remove(
            documents, as_fraction(threshold), shingler, verify_tiles, bands, band_rows
        )
    # `n_lines` temporarily holds the array of lines so that the text is split only once.
    lines = col("n_lines")
    removed_indices = col("removed_lines")
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), removed_indices)
    deduped_text = array_join(
        transform(retained_indices, lambda line_no: lines[line_no]), "\n"
    )
    output_columns = {
        "text": when(removed_indices.isNull(), col("text")).otherwise(deduped_text),
        "n_lines": zeroifnull(array_size(lines)),
        "removed_lines": coalesce(removed_indices, array()),
    }
    return (
        join_on_document_key(documents, removals_df)
        .withColumn("n_lines", _split_lines())
        .withColumns(output_columns)
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return each non-blank line's location (`place`), trimmed text (`line`) and hash (`node`)."""
    keyed_df = documents.select(document_key().alias("key"), "text")
    lines = keyed_df.select("key", posexplode(_split_lines()).alias("line_no", "line"))
    # Trimming a character set is linear in the line length, so check both ends first.
    line = col("line")
    is_padded = any_of(
        line.startswith(char) | line.endswith(char) for char in _TRIM_CHARS
    )
    trimmed = (
        when(is_padded, btrim(line, lit(_TRIM_CHARS))).otherwise(line).alias("line")
    )
    lines = lines.select(struct("key", "line_no").alias("place"), trimmed)
    return lines.filter(col("line") != "").withColumn("node", xxhash64("line"))


@staged
def _find_lines_to_remove(
    documents: DataFrame,
    threshold: Fraction,
    shingler: Shingler,
    verify_tiles: Callable[[DataFrame, Fraction], DataFrame],
    bands: int,
    band_rows: int,
) -> DataFrame:
    occurrences = _explode_lines(documents)
    banded = _compute_band_hashes(occurrences, shingler, bands, band_rows)
    members = _find_band_collisions(banded)
    candidate_lines_df = _find_candidate_lines(occurrences, banded, members)
    release_staged(banded)

    distinct_candidates_df = (
        candidate_lines_df.dropna(subset="line")
        .groupBy("node")
        .agg(first("line").alias("item"))
    )
    items_df = stage(distinct_candidates_df.withColumn("size", octet_length("item")))
    verifier = CandidateVerifier(
        items_df, threshold, _TILE_LINES, shingler.as_set, shingler.contrast
    )
    components_df = verifier.components(members, verify_tiles)

    component = coalesce("component", "node").alias("component")
    locations_df = stage(
        candidate_lines_df.join(components_df, "node", "left").select(
            "place", component
        )
    )
    first_locations_df = stage(
        locations_df.groupBy("component").agg(F.min("place").alias("keeper"))
    )
    return (
        locations_df.join(first_locations_df, "component")
        .filter(col("place") != col("keeper"))
        .groupBy(col("place.key").alias("key"))
        .agg(sort_array(collect_set("place.line_no")).alias("removed_lines"))
    )


@staged
def _compute_band_hashes(
    lines: DataFrame, shingler: Shingler, bands: int, band_rows: int
) -> DataFrame:
    """Return `node`, `is_repeated` and one hash column per LSH band for each distinct line."""
    is_repeated = (count("*") > 1).alias("is_repeated")
    distinct_lines_df = lines.groupBy("node").agg(
        is_repeated, first("line").alias("line")
    )
    signatures_df = shingler.signatures(distinct_lines_df, bands * band_rows)
    minhashes = [col("signature")[i] for i in range(bands * band_rows)]
    band_hashes = [
        xxhash64(lit(band), *minhashes[band::bands]) for band in range(bands)
    ]
    band_columns = (
        band_hash.alias(f"band_{band}") for band, band_hash in enumerate(band_hashes)
    )
    return signatures_df.select("node", "is_repeated", *band_columns)


@staged
def _find_band_collisions(banded: DataFrame) -> DataFrame:
    """Return `(bucket, node, role)` for the LSH buckets that contain multiple distinct lines.

    Bucket sizes are counted in one shuffle. Skewed buckets, detected by sampling, are known to
    contain collisions and skip that shuffle; there are at most _MAX_SKEWED_BUCKETS of them.
    """
    band_columns = banded.drop("node", "is_repeated").columns
    bucket = explode(array(*band_columns)).alias("bucket")
    entries_df = banded.select("node", bucket)
    sample_df = banded.filter(col("node") % _SAMPLING_DIVISOR == 0)
    n_sampled = sample_df.count() * len(band_columns)
    sample_counts_df = sample_df.select(bucket).groupBy("bucket").count()
    skewed_df = broadcast(
        sample_counts_df.filter(col("count") > max(n_sampled / _MAX_SKEWED_BUCKETS, 1))
    )
    bucket_size = count("*").over(Window.partitionBy("bucket"))
    non_skewed_df = (
        entries_df.join(skewed_df, "bucket", "left_anti")
        .withColumn("size", bucket_size)
        .filter("size > 1")
    )
    members = non_skewed_df.drop("size").union(
        entries_df.join(skewed_df, "bucket", "left_semi")
    )
    return members.withColumn("role", lit(0))


@staged
def _find_candidate_lines(
    occurrences: DataFrame, banded: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the occurrences of exact duplicates and LSH candidates. Only the latter keep their text."""
    flagged_nodes_df = stage(
        members.select("node", lit(True).alias("is_candidate"))
        .union(banded.filter("is_repeated").select("node", lit(False)))
        .groupBy("node")
        .agg(F.max("is_candidate").alias("is_candidate"))
    )
    candidate_text = when(col("is_candidate"), col("line")).alias("line")
    prefiltered_df, _ = split_by_candidate_keys(
        occurrences, flagged_nodes_df.select("node")
    )
    return prefiltered_df.join(flagged_nodes_df.hint("shuffle_hash"), "node").select(
        "node", "place", candidate_text
    )
