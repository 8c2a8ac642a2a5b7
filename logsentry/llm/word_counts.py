"""Exact corpus word counts and a unigram language model with add-one smoothing.

Text is split on ASCII whitespace and A-Z is lowercased. Every text ends with an end-of-text token.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
    when,
    zeroifnull,
)

from logsentry.llm import batches
from logsentry.llm.corpus import text_or_empty
from logsentry.sources.scratch import stage, staged

END_OF_TEXT = ""
RESULT_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")

_MAX_BROADCAST_WORD_LENGTH = 24
_BATCHES_PER_AGGREGATION = 4


def count_words(documents: DataFrame) -> DataFrame:
    """Return staged `(word, n)` counts, including END_OF_TEXT. Null text is treated as empty."""

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(record_batches, _BATCHES_PER_AGGREGATION)):
            words = [batches.split_words(batch["text"]).values for batch in chunk]
            end_tokens = pa.repeat(END_OF_TEXT, sum(map(len, chunk)))
            counts = pc.value_counts(pa.chunked_array([*words, end_tokens]))
            yield pa.record_batch(counts.flatten(), ["word", "n"])

    batches.limit_arrow_batch_bytes()
    partial_counts = documents.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "word string, n long"
    )
    return stage(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))


@staged
def compute_unigram_scores(
    documents: DataFrame, counts: DataFrame, frequent_words: int = 1 << 21
) -> DataFrame:
    """Score each document, replacing its `text` column with RESULT_COLUMNS.

    `base_score` sums log10((c + 1) / (N + V + 1)) over a text's tokens, where c is the token's
    count, N the total token count (`train_tokens`) and V the vocabulary size. `n_known` is the
    number of tokens with c > 0.

    Short words with a relative frequency of at least 1 / `frequent_words` (so at most
    `frequent_words` of them) are looked up map-side. Only the remaining words are joined, which
    avoids skew from hot keys. Null or empty text consists of just the end-of-text token. If
    `counts` is empty, every token is out of vocabulary and scores 0.
    """
    is_end_token = col("word") == END_OF_TEXT
    totals = counts.agg(
        F.sum("n"), count("*"), F.max(when(is_end_token, col("n")))
    ).first()
    total_tokens, vocab_size, n_end_tokens = (value or 0 for value in totals)
    frequent_counts = counts.filter(
        (col("n") >= total_tokens / frequent_words)
        & (octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH)
    ).toArrow()
    frequent_vocab = frequent_counts["word"].combine_chunks()
    log_counts = np.append(np.log10(frequent_counts["n"].to_numpy() + 1), 0)

    def score_frequent_words(texts: pa.Array) -> pa.Array:
        words = batches.split_words(texts)
        vocab_indices = (
            pc.index_in(words.values, frequent_vocab).fill_null(-1).to_numpy()
        )
        rare_indices = np.flatnonzero(vocab_indices < 0)
        columns = [
            np.diff(words.bounds),
            batches.segment_sums(log_counts[vocab_indices], words.bounds),
            batches.pack_lists(
                words.values.take(rare_indices),
                np.searchsorted(rare_indices, words.bounds),
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "log_sum", "rare"])

    partial_score_udf = batches.batch_udf(
        score_frequent_words,
        "n_words long, log_sum double, rare array<string>",
        batches.LARGE_BATCH_SIZE,
    )
    df = documents.drop(*RESULT_COLUMNS).withColumn(
        "base_score", partial_score_udf(text_or_empty())
    )
    df = stage(
        df.drop("text").select(
            struct("*").alias("row"), monotonically_increasing_id().alias("row_no")
        )
    )
    partial_score = col("row.base_score")
    rare_scores = (
        df.select("row_no", explode(partial_score["rare"]).alias("word"))
        .join(counts.hint("shuffle_hash"), "word")
        .groupBy("row_no")
        .agg(count("*").alias("n_found"), F.sum(log10(col("n") + 1)).alias("log_sum"))
    )
    n_tokens = partial_score["n_words"] + 1
    n_frequent = (
        partial_score["n_words"] - size(partial_score["rare"]) + int(n_end_tokens > 0)
    )
    log_sum = (
        partial_score["log_sum"]
        + zeroifnull("log_sum")
        + float(np.log10(n_end_tokens + 1))
    )
    results = struct(
        n_tokens.alias("n_tokens"),
        (n_frequent + zeroifnull("n_found")).alias("n_known"),
        lit(total_tokens).cast("long").alias("train_tokens"),
        (log_sum - n_tokens * float(np.log10(total_tokens + vocab_size + 1))).alias(
            "base_score"
        ),
    )
    scored = df.join(rare_scores, "row_no", "left").select(
        col("row").withField("base_score", results).alias("row")
    )
    result_columns = {name: col("base_score")[name] for name in RESULT_COLUMNS}
    return scored.select("row.*").withColumns(result_columns)
