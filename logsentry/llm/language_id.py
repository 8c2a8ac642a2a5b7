"""Language identification by kernel ridge regression with a string kernel.

The blended spectrum presence kernel counts the character n-grams, of every length up to a limit,
that two texts share, normalised by the geometric mean of their n-gram counts (Ionescu, Popescu and
Cahill, 2014). N-grams are identified by a 64-bit hash. The Nystroem approximation restricts the
solution to a few landmark texts, so training only aggregates small matrices across the cluster.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, row_number, struct, xxhash64

from logsentry.llm import batches
from logsentry.llm.corpus import text_or_empty
from logsentry.llm.learning import sum_vectors
from logsentry.sources.scratch import collect_bounded, stage, staging_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_LETTER_PATTERN = r"\p{L}"
_WEIGHTS_PER_POSTING = 8
_MIN_LANDMARKS_PER_LANGUAGE = 4


class LandmarkIndex:
    """Inverted index from sorted, distinct n-gram hashes (`grams`) to the landmarks containing them."""

    def __init__(self, ngram_sets: Sequence[np.ndarray]) -> None:
        self.sizes = np.array([len(ngrams) for ngrams in ngram_sets], np.int64)
        ngrams = np.concatenate([np.zeros(0, np.uint64), *ngram_sets])
        self.grams, self.n_holders = np.unique(ngrams, return_counts=True)
        self._starts = batches.lengths_to_offsets(self.n_holders)
        landmark_ids = batches.segment_ids(batches.lengths_to_offsets(self.sizes))
        self._holders = landmark_ids[np.argsort(ngrams)].astype(
            np.min_scalar_type(len(ngram_sets))
        )

    def find(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the index positions of `ngrams`, skipping any that no landmark contains."""
        indices = np.searchsorted(self.grams, ngrams)
        return indices[self.grams.take(indices, mode="clip") == ngrams]

    def overlaps(self, indices: np.ndarray) -> np.ndarray:
        """Count each landmark's n-grams among `indices`, divided by the square root of its size."""
        counts = self.n_holders[indices]
        postings = self._starts[indices].repeat(counts) + batches.segment_positions(
            batches.lengths_to_offsets(counts)
        )
        return np.bincount(
            self._holders[postings], minlength=len(self.sizes)
        ) / np.sqrt(self.sizes)

    def kernel(self, ngrams: np.ndarray) -> np.ndarray:
        """Compute the normalised presence kernel between a text's n-gram hashes and each landmark."""
        return self.overlaps(self.find(ngrams)) / np.sqrt(len(ngrams))


@dataclass(frozen=True)
class LanguageIdentifier:
    """One-vs-rest language classifier with one regression per language.

    For n-grams that occur in many landmarks, the landmark `coefficients` are pre-aggregated into
    the row of `weights` given by `row_of`. Rarer n-grams map to the all-zero row 0 and are summed
    per text at prediction time, so the model size does not scale with n-grams times languages.
    """

    languages: list[str]
    longest_gram: int
    landmarks: LandmarkIndex
    coefficients: np.ndarray
    row_of: np.ndarray
    weights: np.ndarray

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add `lang_pred` and its `score`, the regression output clipped to [0, 1].

        The prediction uses the full `text` and no other column. Null texts and texts without
        letters get 'und' and 0, as do all texts if the model is empty. Ties go to the language
        that sorts first. All rows are preserved, including duplicates.
        """
        identify_udf = batches.batch_udf(
            self._identify, "lang_pred string, score double"
        )
        input_df = documents.drop("lang_pred", "score")
        nested_df = input_df.select(
            struct("*").alias("row"), identify_udf(text_or_empty()).alias("found")
        )
        return nested_df.select("row.*", "found.*")

    def _identify(self, texts: pa.Array) -> pa.Array:
        label_ids = np.zeros(len(texts), np.int64)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        scorable_rows = np.flatnonzero(has_letter & bool(self.languages))
        for row, text in zip(
            scorable_rows, batches.to_python_strings(texts.take(scorable_rows))
        ):
            language_scores = self._values(hash_char_ngrams(text, self.longest_gram))
            label_ids[row], scores[row] = (
                language_scores.argmax() + 1,
                language_scores.max(),
            )
        labels = pa.array([UNDETERMINED, *self.languages]).take(label_ids)
        return pa.StructArray.from_arrays(
            [labels, scores.clip(0, 1)], ["lang_pred", "score"]
        )

    def _values(self, ngrams: np.ndarray) -> np.ndarray:
        indices = self.landmarks.find(ngrams)
        weight_rows = self.row_of.take(indices)
        sums = np.ones(len(weight_rows)) @ self.weights.take(weight_rows, axis=0)
        if not weight_rows.all():
            sums += (
                self.landmarks.overlaps(indices[weight_rows == 0]) @ self.coefficients
            )
        # Cast to float32 so that the solver's rounding error does not break ties.
        return (sums / np.sqrt(len(ngrams))).astype(np.float32)


def fit_language_identifier(
    documents: DataFrame,
    max_ngram_length: int = 4,
    landmarks: int = 256,
    ridge: float = 0.1,
    texts_per_language: int = 2000,
) -> LanguageIdentifier:
    """Train on `text` and `lang`, skipping rows with a null language or no letters.

    Up to `texts_per_language` distinct, untruncated texts are sampled by hash for each language.
    Landmarks are split evenly across languages, with a minimum of four each. Raises an error if
    `lang` has more than MAX_LANGUAGES distinct values.
    """
    labelled_df = documents.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    )
    labelled_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    labelled_df = labelled_df.withColumn("draw", xxhash64("text"))
    with staging_scope():
        languages, sample_df = _sample_per_language(labelled_df, texts_per_language)
        if not languages:
            return _build_identifier([], max_ngram_length, [], np.zeros((0, 0)))
        landmarks_per_language = max(
            _MIN_LANDMARKS_PER_LANGUAGE, landmarks // len(languages)
        )
        landmark_ngrams = _select_landmarks(
            sample_df, landmarks_per_language, max_ngram_length
        )
        kernel = LandmarkIndex(landmark_ngrams).kernel

        def compute_normal_equations(batch: pa.RecordBatch) -> dict:
            texts = batches.to_python_strings(batch["text"])
            similarities = np.array(
                [kernel(hash_char_ngrams(text, max_ngram_length)) for text in texts]
            )
            targets = np.eye(len(languages))[
                pc.index_in(batch["lang"], pa.array(languages))
            ]
            return {
                "vector": [
                    (similarities.T @ np.hstack([similarities, targets])).ravel()
                ]
            }

        n_partitions = documents.sparkSession.sparkContext.defaultParallelism
        partial_sums_df = batches.map_batches(
            sample_df.repartition(n_partitions),
            compute_normal_equations,
            "vector array<double>",
            batches.LARGE_BATCH_SIZE,
        )
        sums = sum_vectors(
            partial_sums_df,
            len(landmark_ngrams) * (len(landmark_ngrams) + len(languages)),
        )
    gram_matrix, moments = np.hsplit(
        sums.reshape(len(landmark_ngrams), -1), [len(landmark_ngrams)]
    )
    penalty = ridge * np.array([kernel(ngrams) for ngrams in landmark_ngrams])
    coefficients = np.linalg.lstsq(gram_matrix + penalty, moments, rcond=1e-10)[0]
    return _build_identifier(languages, max_ngram_length, landmark_ngrams, coefficients)


def hash_char_ngrams(text: str, max_ngram_length: int) -> np.ndarray:
    """Return the sorted, distinct character n-gram hashes of the lowercased, space-padded text."""
    char_hashes = batches.splitmix64(
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    )
    hashes = [char_hashes]
    for length in range(1, max_ngram_length):
        hashes.append(
            hashes[-1][:-1] * np.uint64(0x9E3779B97F4A7C15) + char_hashes[length:]
        )
    return batches.distinct(np.concatenate(hashes))


def _build_identifier(
    languages: list[str],
    max_ngram_length: int,
    landmark_ngrams: list[np.ndarray],
    coefficients: np.ndarray,
) -> LanguageIdentifier:
    landmarks = LandmarkIndex(landmark_ngrams)
    is_common = landmarks.n_holders * _WEIGHTS_PER_POSTING >= len(languages)
    ngram_to_row = np.cumsum(is_common) * is_common
    weights = np.zeros((is_common.sum() + 1, len(languages)))
    for ngrams, coefficient in zip(landmark_ngrams, coefficients):
        weights[ngram_to_row[landmarks.find(ngrams)]] += coefficient / np.sqrt(
            len(ngrams)
        )
    weights[0] = 0
    return LanguageIdentifier(
        languages, max_ngram_length, landmarks, coefficients, ngram_to_row, weights
    )


def _sample_per_language(
    labelled_df: DataFrame, sample_size: int
) -> tuple[list[str], DataFrame]:
    """Return the sorted languages and, for each, the distinct texts with the lowest `draw` hashes."""
    rank_window = Window.partitionBy("lang", "salt").orderBy("draw")
    bottom_k_df = labelled_df.select("lang", "draw").distinct()
    for salt in (col("draw") % 1024, lit(0)):
        ranked_df = bottom_k_df.withColumn("salt", salt).withColumn(
            "no", row_number().over(rank_window)
        )
        bottom_k_df = ranked_df.filter(col("no") <= sample_size)
    cutoffs_df = bottom_k_df.groupBy("lang").agg(F.max("draw"))
    cutoffs = dict(collect_bounded(cutoffs_df, MAX_LANGUAGES, "languages"))
    if not cutoffs:
        return [], labelled_df
    cutoff = create_map(*(lit(value) for pair in cutoffs.items() for value in pair))[
        col("lang")
    ]
    return sorted(cutoffs), stage(labelled_df.filter(col("draw") <= cutoff).distinct())


def _select_landmarks(
    sample_df: DataFrame, landmarks_per_language: int, max_ngram_length: int
) -> list[np.ndarray]:
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ngrams_udf = batches.batch_udf(
        lambda texts: [
            hash_char_ngrams(text.as_py(), max_ngram_length).tobytes() for text in texts
        ],
        "binary",
    )
    landmarks_df = sample_df.withColumn("rank", rank).filter(
        col("rank") <= landmarks_per_language
    )
    packed_ngrams = sorted(
        row[0] for row in landmarks_df.select(ngrams_udf("text")).collect()
    )
    return [np.frombuffer(packed, np.uint64) for packed in packed_ngrams]
