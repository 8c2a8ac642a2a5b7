"""Fast encoding of whole batches with a tokenizer of the `tokenizers` library."""

import os
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from logsentry.llm.batches import lengths_to_offsets
from logsentry.llm.pieces import CachedPieceEncoder, split_into_pieces


class SubwordEncoder:
    """Gives the ids that the library gives for whole texts, without adding special tokens.

    A byte-level tokenizer never merges across certain places, such as before a space that follows
    a word. Texts are cut there, so that the library sees each distinct piece only once. Any other
    tokenizer gets the texts whole.
    """

    def __init__(self, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.vocabulary_size = tokenizer.get_vocab_size()
        self._may_cut = _supports_presplitting(tokenizer)
        if self._may_cut:
            self._encode = CachedPieceEncoder(
                partial(_encode_joined, tokenizer, _token_byte_lengths(tokenizer))
            )
        else:
            self._encode = CachedPieceEncoder(partial(_encode_each, tokenizer))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts that are not null, end to end, and the bounds of each text's ids."""
        if self._may_cut:
            return self._encode(*split_into_pieces(texts))
        return self._encode(texts, np.arange(len(texts) + 1))


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> Iterator[list[int]]:
    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for some in batched(texts, 16):
        for encoding in tokenizer.encode_batch_fast(some, add_special_tokens=False):
            yield encoding.ids


def _encode_joined(
    tokenizer: Tokenizer, token_bytes: np.ndarray, pieces: list[str]
) -> Iterator:
    """Words that stay apart when written in a row are encoded many to a text, which is faster."""
    is_word = [
        p[0] == " " and ("!" <= p[-1] <= "~" or "\xc0" <= p[-1] <= "\u07ff")
        for p in pieces
    ]
    words = [piece for piece, flag in zip(pieces, is_word) if flag]
    ids = list(
        chain.from_iterable(
            _encode_each(tokenizer, list(map("".join, batched(words, 64))))
        )
    )
    word_bounds = lengths_to_offsets([len(word.encode()) for word in words])
    cuts = np.searchsorted(lengths_to_offsets(token_bytes[ids]), word_bounds).tolist()
    of_words = (ids[start:stop] for start, stop in pairwise(cuts))
    of_others = _encode_each(
        tokenizer, [p for p, flag in zip(pieces, is_word) if not flag]
    )
    return (next(of_words if flag else of_others) for flag in is_word)


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """How many bytes each id stands for. Byte-level tokens are spelled with a character each."""
    sizes = {number: len(token) for token, number in tokenizer.get_vocab().items()}
    for number, token in tokenizer.get_added_tokens_decoder().items():
        sizes[number] = len(token.content.encode())
    return np.array([sizes.get(number, 0) for number in range(max(sizes) + 1)])


def _supports_presplitting(tokenizer: Tokenizer) -> bool:
    splitter = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and not any(
            (token.lstrip or token.rstrip or token.single_word)
            or len(split_into_pieces(pa.array([token.content]))[0]) > 1
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
