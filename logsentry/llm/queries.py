"""Report queries, one per corpus operator, each run over the full tables of a corpus directory.

Reports contain counts and digests rather than texts and ids, so that two runs or two systems can
be compared cheaply. Call the operators directly to get the texts, spans, ids and files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from logsentry.llm import bpe, identifiers, word_counts
from logsentry.llm.corpus import (
    document_key,
    in_fold,
    read_table,
    resolve_tokenizer_path,
)
from logsentry.llm.decontamination import decontaminate
from logsentry.llm.jaccard_join import assign_similarity_components
from logsentry.llm.language_id import fit_language_identifier
from logsentry.llm.language_model import fit_language_model, subword_ids
from logsentry.llm.line_dedup import dedup_lines
from logsentry.llm.quality import fit_quality_model
from logsentry.llm.sanitization import sanitize
from logsentry.llm.token_store import write_token_store
from logsentry.llm.top_k import quantize, top_k
from logsentry.sources.files import TemporaryFolder
from logsentry.sources.scratch import release_staged, get_checkpoint_dir, stage

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
GOOD_QUALITY_THRESHOLD = 0.7


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's direct identifier counts by kind and all of its redacted spans."""
    sanitized = sanitize(read_table(spark, data_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return sanitized.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in identifiers.PII_TYPES
        ),
        sha2(serialize_spans(filter_spans(*identifiers.PII_TYPES)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return dedup_lines(documents).select(
        "doc_id", "n_lines", size("removed_lines").alias("n_removed"), "text"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the four of five folds not `held_out`."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    predictions = fit_language_identifier(documents.filter(~held_out)).predict(
        documents
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on the labels of documents not `held_out`."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = fit_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= GOOD_QUALITY_THRESHOLD).cast("int")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches by inner product for each vector whose id is divisible by 100."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def encoding_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report digests of each document's BPE token ids and of the bytes they decode to."""
    vocabulary = bpe.Vocabulary.load(resolve_tokenizer_path(RANKS_FILE, tokenizer_dir))
    serialized_ids = array_join(col("token_ids").cast("array<string>"), " ")
    documents = read_table(spark, data_dir, "documents")
    return bpe.encode(documents, vocabulary, round_trip=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's log10 probability under the attention model and a unigram baseline.

    Both models are trained on the six of seven folds that are not `held_out`.
    """
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    documents = documents.select("doc_id", "text", document_key().alias("key"))
    vocabulary = bpe.Vocabulary.load(resolve_tokenizer_path(RANKS_FILE, tokenizer_dir))
    encoded = stage(
        documents.select("doc_id", "key", subword_ids(vocabulary).alias("ids"))
    )
    model = fit_language_model(encoded.filter(~held_out), vocabulary)
    scores = stage(
        encoded.select("key", model.score("ids").alias("score")).dropDuplicates(["key"])
    )
    release_staged(encoded)
    counts = word_counts.count_words(documents.filter(~held_out))
    unigram_scores = word_counts.compute_unigram_scores(documents, counts)
    return unigram_scores.join(scores, "key").select(
        "doc_id", held_out.alias("held_out"), *word_counts.RESULT_COLUMNS, "score"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to connected components at Jaccard similarity >= 0.85 on 4-word shingles."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    components = assign_similarity_components(
        documents, shingle_words=4, threshold=0.85
    )
    return components.select("doc_id", "n_shingles", "component_id")


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write a token store, look up each document by key, and report its offset and checksum.

    Without `output_dir`, the store is temporary and lasts until the application ends.
    """
    documents = read_table(spark, data_dir, "documents")
    store_dir = output_dir or TemporaryFolder(spark, get_checkpoint_dir(spark)).path
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    store = write_token_store(documents, store_dir, tokenizer_path, end_id=2)
    return store.lookup(documents).select(
        "doc_id",
        "start",
        (length("payload") / 4).cast("long").alias("n_tokens"),
        crc32("payload").alias("ids_crc32"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark 10-grams, and the matched items."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontaminate(
        documents, read_table(spark, data_dir, "benchmark"), min_words=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
