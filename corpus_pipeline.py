"""Pipeline from raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory,
which also contains `labels` and `benchmark`. Every stage but the last preserves its input columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, sha2, size, struct, when

from logsentry.llm import bpe
from logsentry.llm.corpus import read_table, resolve_tokenizer_path
from logsentry.llm.decontamination import decontaminate
from logsentry.llm.jaccard_join import drop_near_duplicates
from logsentry.llm.line_dedup import dedup_lines
from logsentry.llm.quality import fit_quality_model
from logsentry.llm.queries import GOOD_QUALITY_THRESHOLD, RANKS_FILE
from logsentry.sources.scratch import release_staged, staged


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. Null and empty texts are also scored.

    If no documents are labelled, the classifier cannot be trained and all documents are kept.
    """
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return (
        docs.filter(model.score() >= GOOD_QUALITY_THRESHOLD)
        if model.weights.any()
        else docs
    )


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines and drop documents left blank. Other blank documents are kept."""
    deduplicated_df = dedup_lines(_pack_rows(docs))
    filtered_df = deduplicated_df.filter(
        (size("removed_lines") == 0) | col("text").rlike(r"\S")
    )
    return _unpack_rows(filtered_df, col("text"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents match when their 5-word shingles have a Jaccard similarity of at least 0.8. Texts
    without words never match and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop fully contaminated documents. Blank documents are kept."""
    cleaned_df = decontaminate(_pack_rows(docs), read_table(spark, sf_dir, "benchmark"))
    return _unpack_rows(
        cleaned_df.filter("n_hit = 0 OR n_hit < n_words"), col("clean_text")
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, token count, and the SHA-256 of the decoded bytes.

    Null and empty texts produce no token ids.
    """
    vocabulary = bpe.Vocabulary.load(resolve_tokenizer_path(RANKS_FILE))
    return bpe.encode(docs, vocabulary, round_trip=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_duplicate_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply STAGES to the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_df = docs
        docs = staged(stage)(spark, docs, sf_dir)
        if stage_index:
            release_staged(previous_df)
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Copy each row into a struct so that operator outputs cannot overwrite same-named columns."""
    return docs.select("doc_id", "text", struct("*").alias("original"))


def _unpack_rows(df: DataFrame, text: Column) -> DataFrame:
    """Restore the original rows with the new text, updating `n_chars` if that column exists."""
    original = col("original")
    updated = original.withField("text", text)
    for field in df.schema["original"].dataType:
        if field.name == "n_chars":
            length = when(text != original["text"], F.length(text).cast(field.dataType))
            updated = updated.withField(
                "n_chars", coalesce(length, original["n_chars"])
            )
    return df.select(updated.alias("row")).select("row.*")
