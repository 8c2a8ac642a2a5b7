"""Split texts into passages and extract a fixed-length feature vector for each."""

import string

import numpy as np
import pyarrow as pa

from logsentry.llm import batches

_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:'\"()-",
    bytes(range(0x80)),
    bytes(range(0x100)),
)
_BYTE_TO_CLASS = bytes(
    next(class_id for class_id, codes in enumerate(_BYTE_CLASSES) if code in codes)
    for code in range(256)
)
_LENGTH_BINS = 8
_WORD_BUCKETS = 64
_PHRASE_WORDS = 4

N_FEATURES = len(_BYTE_CLASSES) + _LENGTH_BINS + _WORD_BUCKETS + 4


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with N_FEATURES values per passage, and the row offsets of each text.

    Each text is split evenly into passages of at most `passage_words` words; a text without words
    yields one empty passage. The features are normalised histograms of byte classes, word lengths
    and hashed words, three repetition rates, and the passage length.
    """
    words = batches.split_words(texts, lower=False)
    n_words = np.diff(words.bounds)
    n_passages = np.maximum(1, -(-n_words // passage_words))
    passage_offsets = batches.lengths_to_offsets(n_passages)
    passage_to_text = batches.segment_ids(passage_offsets)
    passage_starts = (
        batches.segment_positions(passage_offsets)
        * n_words[passage_to_text]
        // n_passages[passage_to_text]
    )
    word_offsets = np.append(
        words.bounds[passage_to_text] + passage_starts, words.bounds[-1]
    )
    word_to_passage = batches.segment_ids(word_offsets)
    passage_lengths = np.diff(word_offsets)

    def compute_histograms(
        passage_ids: np.ndarray, bins: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_ids * n_bins + bins, minlength=len(passage_lengths) * n_bins
        )
        counts = counts.reshape(-1, n_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    data, byte_offsets = batches.unpack_strings(words.values)
    byte_classes = np.frombuffer(data.translate(_BYTE_TO_CLASS), np.uint8)
    word_hashes = batches.hash_words(words.values)
    ngram_hashes = batches.hash_ngrams(word_hashes, words.bounds, _PHRASE_WORDS)
    passage_word_keys = word_hashes + word_to_passage.view(np.uint64)
    repeats_previous = np.zeros(len(word_hashes), bool)
    repeats_previous[1:] = passage_word_keys[1:] == passage_word_keys[:-1]
    repetition_masks = (
        repeats_previous,
        _duplicate_mask(passage_word_keys),
        _duplicate_mask(
            ngram_hashes + passage_to_text[word_to_passage].view(np.uint64)
        ),
    )
    features = [
        np.sqrt(
            compute_histograms(
                batches.segment_ids(byte_offsets[word_offsets]),
                byte_classes,
                len(_BYTE_CLASSES),
            )
        ),
        compute_histograms(
            word_to_passage,
            np.minimum(np.diff(byte_offsets) // 2, _LENGTH_BINS - 1),
            _LENGTH_BINS,
        ),
        compute_histograms(
            word_to_passage,
            word_hashes.view(np.int64) & (_WORD_BUCKETS - 1),
            _WORD_BUCKETS,
        ),
        *(
            compute_histograms(word_to_passage, mask, 2)[:, 1:]
            for mask in repetition_masks
        ),
        passage_lengths[:, None] / passage_words,
    ]
    return np.hstack(features, dtype=np.float32), passage_offsets


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    duplicate_positions = np.flatnonzero(np.diff(values[order]) == 0)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[duplicate_positions]] = is_duplicate[
        order[duplicate_positions + 1]
    ] = True
    return is_duplicate
