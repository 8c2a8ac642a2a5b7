"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Each shingle set is partitioned into segments; see `set_partitions`. A set with too many unique
   segments cannot match any other, so a single aggregation prunes most of the corpus.
2. The remaining sets are deduplicated and added to an inverted index, keyed by each segment and
   each of its one-deletion neighbors (the segment with one element removed).
3. A set that may differ from a match in H elements must rule out H + 1 differences. Probing a
   segment rules out one, and probing its one-deletion neighbors a second. Each set picks the
   probes with the shortest posting lists, which avoids boilerplate segments.
4. Candidate pairs are verified exactly; see `linking`.

Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle
width is a single shingle. Null texts and texts without words have empty sets and match nothing.
Shingles are compared by their 64-bit hashes.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from logsentry.llm import batches
from logsentry.llm.corpus import join_on_document_key, document_key, text_or_empty
from logsentry.llm.linking import CandidateVerifier, as_fraction
from logsentry.llm.set_partitions import (
    Partitioning,
    BandAssignments,
    build_shingle_sets,
)
from logsentry.llm.tiles import find_scored_edges, find_spanning_edges
from logsentry.sources.scratch import release_staged, stage, staged

_KEY_SCHEMA = "key struct<doc_id: long, text_hash: long>"
_TILE_SETS = 512


def assign_similarity_components(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add `n_shingles`, `component_id` and `is_first` to every row.

    Two documents are connected if their Jaccard similarity is greater than or equal to the
    threshold. `component_id` is the smallest id in the connected component, and `is_first` marks
    one document per component, the one with that id. Null ids sort last. Duplicate rows are treated
    as one document and get the same result. Empty input returns no rows.
    """
    return join_on_document_key(
        documents, _compute_components(documents, shingle_words, as_fraction(threshold))
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep exactly one row, with all its columns, for the first document of each component."""
    representatives = _compute_components(
        documents, shingle_words, as_fraction(threshold)
    ).filter("is_first")
    keyed = documents.select(struct("*").alias("row"), document_key().alias("key"))
    representative_rows = keyed.join(
        representatives.select("key").hint("shuffle_hash"), "key"
    )
    return representative_rows.dropDuplicates(["key"]).select("row.*")


def find_similar_pairs(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return similar pairs `(class_id, other_id, jaccard)` and membership `(doc_id, class_id)`.

    Documents with identical shingle sets form an equivalence class, identified by its smallest id.
    Each pair of similar classes has one row, smaller id first, so n distinct near-duplicates
    produce up to n * (n - 1) / 2 rows.
    """
    combined = _compute_pairs_and_membership(
        documents, shingle_words, as_fraction(threshold)
    )
    is_pair = col("jaccard").isNotNull()
    pairs = combined.filter(is_pair).select("class_id", "other_id", "jaccard")
    return pairs, combined.filter(~is_pair).select("doc_id", "class_id")


@staged
def _compute_components(
    documents: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    doc_summaries, sets, bucket_members = _generate_candidates(
        documents, shingle_words, threshold
    )
    node_components = _build_verifier(sets, threshold).components(
        bucket_members, find_spanning_edges
    )
    digest_components = stage(
        node_components.join(sets.select("node", "digest"), "node").drop("node")
    )
    group_key = coalesce(
        col("component").cast("string"), F.hex("digest"), to_json("key")
    )
    doc_groups = stage(
        doc_summaries.join(digest_components, "digest", "left").select(
            "key", "n_shingles", group_key.alias("group")
        )
    )
    first_key = F.min(struct(col("key.doc_id").isNull().alias("is_unnamed"), "key"))[
        "key"
    ]
    representatives = stage(doc_groups.groupBy("group").agg(first_key.alias("first")))
    return doc_groups.join(representatives, "group").select(
        "key",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        (col("key") == col("first")).alias("is_first"),
    )


@staged
def _compute_pairs_and_membership(
    documents: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    doc_summaries, sets, bucket_members = _generate_candidates(
        documents, width, threshold
    )
    classes = stage(
        doc_summaries.groupBy("digest").agg(F.min("key.doc_id").alias("class_id"))
    )
    membership = doc_summaries.join(classes, "digest", "left").select(
        "key.doc_id", coalesce("class_id", "key.doc_id").alias("class_id")
    )
    edges = find_scored_edges(
        _build_verifier(sets, threshold).tiles(bucket_members), threshold
    )
    node_classes = stage(sets.join(classes, "digest").select("node", "class_id"))
    pairs = edges.join(node_classes, "node").join(
        node_classes.toDF("neighbour", "other_id"), "neighbour"
    )
    id_cols = ("class_id", "other_id")
    pairs = pairs.select(least(*id_cols), greatest(*id_cols), "jaccard").toDF(
        *id_cols, "jaccard"
    )
    return pairs.unionByName(membership, allowMissingColumns=True)


def _build_verifier(sets: DataFrame, threshold: Fraction) -> CandidateVerifier:
    return CandidateVerifier(sets.select("node", "size", "item"), threshold, _TILE_SETS)


def _generate_candidates(
    documents: DataFrame, shingle_words: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each document's set size and digest, the candidate sets, and their buckets."""
    partitioning = Partitioning(threshold)
    texts = documents.select(document_key().alias("key"), text_or_empty().alias("text"))
    assignments = stage(
        batches.map_batches(
            texts,
            partial(_summarize_band_assignments, partitioning, shingle_words),
            f"{_KEY_SCHEMA}, n_shingles long, digest binary, is_home boolean, allowance long, "
            "signatures array<long>",
        ).withColumn("visit", monotonically_increasing_id())
    )
    doc_summaries = stage(
        assignments.filter("is_home").select("key", "n_shingles", "digest").distinct()
    )
    candidates = _prefilter_candidates(assignments)
    release_staged(assignments)

    def add_shingle_sets(batch: pa.RecordBatch) -> dict:
        shingles, offsets = build_shingle_sets(batch["text"], shingle_words)
        shingle_sets = batches.pack_lists(shingles.view(np.int64), offsets)
        passthrough = {
            name: batch[name] for name in ("node", "digest", "at_home", "as_guest")
        }
        return {**passthrough, "size": np.diff(offsets), "item": shingle_sets}

    sets = stage(
        batches.map_batches(
            texts.join(candidates.hint("shuffle_hash"), "key").dropDuplicates(["key"]),
            add_shingle_sets,
            "node long, digest binary, at_home boolean, as_guest boolean, size long, "
            "item array<long>",
        )
    )
    return doc_summaries, sets, _assign_buckets(sets, partitioning)


def _summarize_band_assignments(
    partitioning: Partitioning, shingle_words: int, batch: pa.RecordBatch
) -> dict:
    shingles, offsets = build_shingle_sets(batch["text"], shingle_words)
    sizes = np.diff(offsets)
    assignments = partitioning.visits(sizes)
    segments = partitioning.segments(shingles, offsets, assignments)
    non_empty_segments = np.flatnonzero(np.bincount(segments.segment_of))
    digests = [
        xxhash.xxh3_128_digest(shingles[start:stop]) if stop > start else None
        for start, stop in zip(offsets, offsets[1:])
    ]
    return {
        "key": batch["key"].take(assignments.owner),
        "n_shingles": sizes[assignments.owner],
        "digest": [digests[row] for row in assignments.owner],
        "is_home": assignments.is_home,
        "allowance": partitioning.most_differences(
            sizes, assignments, with_larger=True
        ),
        "signatures": batches.pack_lists(
            segments.signatures[non_empty_segments].view(np.int64),
            np.searchsorted(non_empty_segments, segments.bounds),
        ),
    }


@staged
def _prefilter_candidates(visits: DataFrame) -> DataFrame:
    """Return one document per class that may have a match. Each unique segment is a difference."""
    unique_segment_counts = (
        visits.select("visit", explode("signatures").alias("signature"))
        .groupBy("signature")
        .agg(count("*").alias("holders"), F.min("visit").alias("visit"))
        .filter(col("holders") == 1)
        .groupBy("visit")
        .agg(count("*").alias("n_private"))
    )
    return (
        visits.filter(col("n_shingles") > 0)
        .join(unique_segment_counts, "visit", "left")
        .filter(zeroifnull("n_private") <= col("allowance"))
        .groupBy("digest")
        .agg(
            F.min("key").alias("key"),
            F.min("visit").alias("node"),
            bool_or("is_home").alias("at_home"),
            bool_or(~col("is_home")).alias("as_guest"),
        )
    )


def _build_index_entries(partitioning: Partitioning, batch: pa.RecordBatch) -> dict:
    """Emit a row for each segment of each band assignment and for each one-deletion neighbor."""
    shingles, offsets = batches.unpack_lists(batch["item"])
    assignments = partitioning.visits(np.diff(offsets))
    in_own_band, in_other_band = (
        np.array(batch[name])[assignments.owner] for name in ("at_home", "as_guest")
    )
    assignments = BandAssignments(
        *(
            field[np.where(assignments.is_home, in_own_band, in_other_band)]
            for field in assignments
        )
    )
    segments = partitioning.segments(shingles.view(np.uint64), offsets, assignments)
    required_probes = (
        partitioning.most_differences(np.diff(offsets), assignments, with_larger=False)
        + 1
    )
    full_signatures = segments.signatures
    segment_indices = np.concatenate(
        [np.arange(len(full_signatures)), segments.segment_of]
    )
    assignment_indices = batches.segment_ids(segments.bounds)[segment_indices]
    signatures = np.concatenate(
        [full_signatures, full_signatures[segments.segment_of] - segments.elements]
    )
    return {
        "signature": signatures.view(np.int64),
        "is_whole": np.arange(len(signatures)) < len(full_signatures),
        "node": batch["node"].take(assignments.owner[assignment_indices]),
        "is_home": assignments.is_home[assignment_indices],
        "segment": batches.segment_positions(segments.bounds)[segment_indices],
        "spare": (2 * partitioning.n_segments[assignments.band] - required_probes)[
            assignment_indices
        ],
    }


@staged
def _assign_buckets(sets: DataFrame, partitioning: Partitioning) -> DataFrame:
    """Return `(bucket, node, role)`: sets that probe a posting list (role 1) or are in it (-1)."""
    entries = batches.map_batches(
        sets,
        partial(_build_index_entries, partitioning),
        "signature long, is_whole boolean, node long, is_home boolean, segment long, spare long",
        batch_size=1 << 16,
        sized_by="item",
    )
    is_whole = col("is_whole")
    is_home = col("is_home")
    posting_counts = stage(
        entries.groupBy("signature")
        .agg(
            count_if(is_home & is_whole).alias("n_whole"),
            count_if(is_home & ~is_whole).alias("n_deleted"),
            (bool_or(is_whole) & (count("*") > 1)).alias("is_shared"),
        )
        .filter("is_shared AND n_whole + n_deleted > 0")
        .drop("is_shared")
    )
    shared_entries = stage(
        entries.join(posting_counts.hint("shuffle_hash"), "signature")
    )

    # Step 1 finds identical segments. Step 2 finds segments with one element added or removed.
    full_segment_probes = shared_entries.withColumns(
        {
            "step": when(is_whole, 1).otherwise(2),
            "bucket": xxhash64("signature", lit(True)),
            "length": col("n_whole") - (is_whole & is_home).cast("long"),
        }
    )
    deletion_probes = shared_entries.filter(is_whole).withColumns(
        {
            "step": lit(2),
            "bucket": xxhash64("signature", lit(False)),
            "length": col("n_deleted"),
        }
    )
    segment_window = Window.partitionBy("node", "is_home", "segment")
    step1_cost, step2_cost = (
        zeroifnull(F.sum(when(col("step") == step, col("length"))).over(segment_window))
        for step in (1, 2)
    )
    # Step 2 is only useful together with step 1, so it must never rank as the cheaper of the two.
    cost = when(col("step") == 1, step1_cost).otherwise(
        greatest(step1_cost, step2_cost)
    )
    cost_desc_window = Window.partitionBy("node", "is_home").orderBy(
        desc("cost"), "segment", desc("step")
    )
    probes = stage(
        full_segment_probes.unionByName(deletion_probes)
        .repartition("node")
        .withColumn("cost", cost)
        .withColumn("rank", dense_rank().over(cost_desc_window))
        .filter("rank > spare AND length > 0")
        .select("bucket", "node", lit(1).alias("role"))
    )
    postings = shared_entries.filter(is_home).select(
        xxhash64("signature", is_whole).alias("bucket"), "node", lit(-1).alias("role")
    )
    return postings.join(
        stage(probes.select("bucket").distinct()), "bucket"
    ).unionByName(probes)
