"""Text classifiers for SQL statements, based on hashed n-grams.

N-gram extraction is the first stage of each pipeline, so it is saved with the model.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_size,
    base64,
    col,
    concat,
    count,
    explode,
    greatest,
    initcap,
    inline,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sha2,
    struct,
    transform,
    unhex,
    upper,
    when,
)

from logsentry.functions.text import null_to_empty
from logsentry.sources.scratch import stage

# Minimum number of statements a word must appear in to count as application vocabulary.
MIN_WORD_COUNT = 3

_HASH_BUCKETS = 1 << 15

# Unigrams and bigrams of words and symbols. Numbers are normalized to 0 and hex literals to 0x,
# since their values do not indicate an attack.
_STATEMENT_NGRAMS_SQL = r"""
    SELECT * EXCEPT (_parts),
           array_sort(array_union(
               _parts, transform(_parts, (part, i) -> concat_ws(' ', part, get(_parts, i + 1)))
           )) AS _grams
    FROM (
        SELECT *, regexp_extract_all(
            regexp_replace(lower(coalesce(query, '')), r'\b(?:0(x)[0-9a-f]+|[0-9]+)\b', '0$1'),
            r'[\w\p{L}\p{N}]+|\S', 0
        ) AS _parts
        FROM __THIS__
    )
"""

# Character bigrams, plus trigrams of the word's shape (vowels, consonants, digits and case).
_WORD_NGRAMS_SQL = r"""
    SELECT * EXCEPT (_letters, _pattern),
           concat(
               regexp_extract_all(_letters, '(?=(..)).', 1),
               regexp_extract_all(_pattern, '(?=(...)).', 1)
           ) AS _grams
    FROM (
        SELECT *,
               concat('^', regexp_replace(lower(word), '[0-9]', '0'), '$') AS _letters,
               concat('^', translate(
                   regexp_replace(word, '[^A-Za-z0-9]', '~'),
                   'aeiouybcdfghjklmnpqrstvwxzAEIOUYBCDFGHJKLMNPQRSTVWXZ123456789',
                   'vvvvvvccccccccccccccccccccVVVVVVCCCCCCCCCCCCCCCCCCCC000000000'
               ), '$') AS _pattern
        FROM __THIS__
    )
"""


def train_statement_model(examples: DataFrame) -> PipelineModel | None:
    """Train a model to predict `is_attack` from `query`. Return None unless both classes occur."""
    return _fit(examples, _STATEMENT_NGRAMS_SQL, col("is_attack"), lit(1))


def with_probability(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Add the positive-class probability predicted by one of this module's models."""
    probability = vector_to_array("probability")[1]
    return model.transform(df).select(*df.columns, probability.alias(output_col))


def extract_statement_words(query: Column | str) -> Column:
    """Extract a statement's distinct alphanumeric tokens, excluding numbers and timestamps.

    Underscores separate words, and `address2` is normalized to `address`.
    """
    without_times = regexp_replace(null_to_empty(query), r"T\d\d:\d\d:[\d.]+Z?", " ")
    tokens = regexp_extract_all(without_times, lit(r"[\p{L}\p{N}]+"), 0)
    words = transform(
        tokens,
        lambda token: regexp_replace(token, r"^\p{N}+$|^(\p{L}+)\p{N}{1,4}$", "$1"),
    )
    return array_remove(array_distinct(words), "")


def train_word_model(word_counts: DataFrame) -> PipelineModel | None:
    """Train a self-supervised gibberish classifier from the `word` and `count` columns.

    Frequent alphabetic words are treated as meaningful. Gibberish examples are generated by
    encoding or hashing the same words, which mimics payloads and random names. Both classes
    include truncated variants so that the model can score tokens of any length.
    """
    word = col("word")
    is_plain = word.rlike(
        r"^(?:\p{Lu}+|\p{Ll}+|\p{L}(?:\p{Lu}?[\p{Ll}\p{Lo}]{2,}+)++)$"
    )
    digest = sha2(word, 256)
    digest_base64 = base64(unhex(digest))
    letters = regexp_replace(digest_base64, "[^A-Za-z]", "")
    length = greatest(F.length(word), lit(8))
    meaningful = [word, lower(word), upper(word), initcap(word)]
    meaningful += [left(lower(word), lit(2)), left(upper(word), lit(3))]
    gibberish = [
        concat(lit("0x"), lower(F.hex(word))),
        concat(lit("0X"), F.hex(word)),
        concat(lit("0x"), left(digest, lit(2))),
        left(regexp_replace(digest_base64, "[^A-Za-z0-9]", ""), lit(5)),
        regexp_replace(base64(word.cast("binary")), "[^A-Za-z0-9]", ""),
        *(
            left(text, length)
            for text in (digest, letters, lower(letters), upper(letters))
        ),
    ]
    samples = [
        struct(text.alias("word"), lit(variants is gibberish).alias("is_gibberish"))
        for variants in (meaningful, gibberish)
        for text in variants
    ]
    vocab = word_counts.filter((col("count") >= MIN_WORD_COUNT) & is_plain)
    is_gibberish = col("is_gibberish")
    # Weight real words higher: they outnumber gibberish, and false positives cost analyst time.
    weight = when(is_gibberish, 1 / len(gibberish)).otherwise(2 / len(meaningful))
    return _fit(
        vocab.select(inline(array(*samples))), _WORD_NGRAMS_SQL, is_gibberish, weight
    )


def flag_gibberish(statements: DataFrame, gibberish_words: DataFrame) -> DataFrame:
    """Flag statements with `words` in `gibberish_words`, reporting the highest-scoring match."""
    top_match = F.max(struct("probability", "word"))
    gibberish_stats = (
        statements.select("event_key", explode("words").alias("word"))
        .join(gibberish_words, "word")
        .groupBy("event_key")
        .agg(
            count("*").alias("n_gibberish"),
            top_match["word"].alias("worst_token"),
            top_match["probability"].alias("worst_probability"),
        )
    )
    return (
        statements.select("event_key", "ts", array_size("words").alias("n_words"))
        .join(gibberish_stats, "event_key", "left")
        .fillna({"n_gibberish": 0})
        .withColumn("has_gibberish", col("n_gibberish") > 0)
    )


def find_gibberish_words(
    word_counts: DataFrame, model: PipelineModel | None
) -> DataFrame:
    """Return words with a gibberish probability above 0.5, or no rows if `model` is None."""
    words = word_counts.select("word")
    if model is None:
        return words.withColumn("probability", lit(0.0)).filter(lit(False))
    return with_probability(words, model, "probability").filter(
        col("probability") > 0.5
    )


def _fit(
    df: DataFrame, ngrams_sql: str, target: Column, weight: Column
) -> PipelineModel | None:
    """Fit the pipeline, first aggregating examples with identical n-grams into weighted rows."""
    tokenizer = SQLTransformer(statement=ngrams_sql)
    weighted_df = stage(
        tokenizer.transform(df)
        .groupBy("_grams", target.cast("double").alias("_target"))
        .agg(F.sum(weight).alias("_weight"))
    )
    if weighted_df.select("_target").distinct().count() < 2:
        return None
    hasher = HashingTF(
        inputCol="_grams", outputCol="_vector", numFeatures=_HASH_BUCKETS
    )
    estimator = LogisticRegression(
        featuresCol="_vector",
        labelCol="_target",
        weightCol="_weight",
        predictionCol="",
        rawPredictionCol="",
        maxIter=25,
        regParam=0.002,
        standardization=False,
    )
    return PipelineModel(
        [tokenizer, hasher, estimator.fit(hasher.transform(weighted_df))]
    )
