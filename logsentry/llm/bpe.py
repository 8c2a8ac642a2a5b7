"""Byte-level BPE encoding in overlapping chunks, and decoding.

Long texts are split into overlapping chunks and distributed across the cluster. Two scans with the
split pattern agree from their first common boundary onward, so adjacent chunks are stitched at a
boundary that both find in their overlap. BPE merges are then applied to each pre-token by rank.
"""

from base64 import b64decode
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import octet_length, xxhash64

from logsentry.llm import batches
from logsentry.llm.corpus import select_texts
from logsentry.llm.pieces import CachedPieceEncoder, split_into_pieces

# GPT-2 pre-tokenization pattern: contractions, letters, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRE_TOKEN_PATTERN = regex.compile(SPLIT_PATTERN)
# Truncating a text changes at most its last two pre-tokens, e.g. when 'll loses a letter.
_UNSTABLE_PRE_TOKENS = 2


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from token bytes to merge rank. The rank is also the token id."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a vocabulary file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as lines:
            return cls(
                {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
            )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return the concatenated token bytes of each id sequence delimited by `offsets`."""
        data, token_offsets = batches.unpack_strings(self.tokens.take(ids))
        return batches.pack_strings(data, token_offsets[offsets], pa.binary())

    @cached_property
    def tokens(self) -> pa.Array:
        """Token bytes, indexed by token id."""
        by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [by_id.get(rank, b"") for rank in range(max(by_id) + 1)], pa.large_binary()
        )

    @cached_property
    def merger(self) -> tiktoken.Encoding:
        """Encoder that applies BPE merges to a single pre-token. Built lazily on first use."""
        # A match-all pattern disables tiktoken's own pre-tokenization, so it only applies merges.
        return tiktoken.Encoding(
            "merger", pat_str=r"(?s).+", mergeable_ranks=self.ranks, special_tokens={}
        )


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 1 << 15,
    overlap: int = 256,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize every row, including duplicates, and return `(doc_id, token_ids)`.

    The result is identical to encoding each text in a single pass. Null and empty texts have no
    ids, and no special tokens are used. Texts that fit in one chunk are encoded without a shuffle.
    If a long pre-token leaves an overlap with no common boundary, the text is re-encoded in a
    single pass from that chunk onward. Empty input returns no rows. With `round_trip`, the same
    task also decodes the final ids back to bytes in a `decoded` column.
    """
    encoder = _ChunkEncoder(vocabulary, chunk_chars, overlap, round_trip)
    texts = select_texts(documents)
    is_long = octet_length("text") > chunk_chars + overlap
    result_schema = "doc_id long, token_ids array<int>" + (
        ", decoded binary" if round_trip else ""
    )
    chunk_key_schema = "doc_id long, text_hash long, chunk_no int"
    chunks = batches.map_batches(
        texts.filter(is_long).withColumn("text_hash", xxhash64("text")),
        encoder.cut,
        f"{chunk_key_schema}, is_last boolean, text string",
    )
    encoded_chunks = batches.map_batches(
        chunks.hint("rebalance", "doc_id", "chunk_no"),
        encoder.encode_chunks,
        f"{chunk_key_schema}, is_stitched boolean, token_ids array<int>",
        batches.LARGE_BATCH_SIZE // 2,
    )
    encoded_long = encoded_chunks.groupBy("doc_id", "text_hash").applyInArrow(
        lambda doc_chunks: encoder.stitch(doc_chunks), result_schema
    )
    encoded_short = batches.map_batches(
        texts.filter(~is_long),
        encoder.encode_whole,
        result_schema,
        batches.LARGE_BATCH_SIZE // 2,
    )
    return encoded_short.unionByName(encoded_long)


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to raw bytes. A null list is treated as empty; an invalid id fails."""

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(*batches.unpack_lists(id_lists))

    return batches.batch_udf(decode_batch, "binary")(token_ids)


class _ChunkEncoder:
    def __init__(
        self, vocabulary: Vocabulary, chunk_chars: int, overlap: int, round_trip: bool
    ) -> None:
        if not 0 < overlap <= chunk_chars:
            raise ValueError("the overlap must be between 1 and the chunk size")
        self._vocabulary = vocabulary
        self._chunk_chars = chunk_chars
        self._overlap = overlap
        self._round_trip = round_trip

        def encode_piece(piece: str) -> list[int]:
            merge = vocabulary.merger.encode_ordinary
            return [
                i
                for pre_token in _PRE_TOKEN_PATTERN.findall(piece)
                for i in merge(pre_token)
            ]

        self._encode = CachedPieceEncoder(lambda pieces: map(encode_piece, pieces))

    def encode_whole(self, batch: pa.RecordBatch) -> dict:
        ids, offsets = self._encode(*split_into_pieces(batch["text"]))
        return self._finished(batch["doc_id"], batches.pack_lists(ids, offsets))

    def cut(self, batch: pa.RecordBatch) -> dict:
        stride = self._chunk_chars
        texts = batches.to_python_strings(batch["text"])
        chunk_counts = np.array(
            [max(1, ceil((len(text) - self._overlap) / stride)) for text in texts]
        )
        offsets = batches.lengths_to_offsets(chunk_counts)
        row_indices = batches.segment_ids(offsets)
        chunk_nos = batches.segment_positions(offsets)
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "text_hash": batch["text_hash"].take(row_indices),
            "chunk_no": chunk_nos,
            "is_last": chunk_nos == chunk_counts[row_indices] - 1,
            "text": [
                texts[row][start : start + stride + self._overlap]
                for row, start in zip(row_indices, chunk_nos * stride)
            ],
        }

    def encode_chunks(self, batch: pa.RecordBatch) -> dict:
        chunks = zip(
            *(batch[name].to_pylist() for name in ("text", "chunk_no", "is_last"))
        )
        pieces, is_stitched = zip(*(self._own_pieces(*chunk) for chunk in chunks))
        keys = {name: batch[name] for name in ("doc_id", "text_hash", "chunk_no")}
        return {**keys, "is_stitched": is_stitched, "token_ids": self._ids(pieces)}

    def stitch(self, chunks: pa.Table) -> pa.Table:
        _, first_indices = np.unique(chunks["chunk_no"].to_numpy(), return_index=True)
        num_copies = len(chunks) // len(first_indices)
        chunks = chunks.take(first_indices)
        ids, offsets = batches.unpack_lists(chunks["token_ids"])
        is_stitched = chunks["is_stitched"].to_pylist()
        if not all(is_stitched):
            valid_end = offsets[is_stitched.index(False)]
            tail_bytes, _ = batches.unpack_strings(
                self._vocabulary.tokens.take(ids[valid_end:])
            )
            tail_ids = self._ids([_PRE_TOKEN_PATTERN.findall(tail_bytes.decode())])
            ids = np.concatenate([ids[:valid_end], tail_ids.values.to_numpy()])
        row = self._finished(
            chunks["doc_id"][:1], pa.array([ids], pa.list_(pa.int32()))
        )
        return pa.concat_tables([pa.table(row)] * num_copies)

    def _finished(self, doc_ids: pa.Array, token_ids: pa.Array) -> dict:
        columns = {"doc_id": doc_ids, "token_ids": token_ids}
        if self._round_trip:
            columns["decoded"] = self._vocabulary.decode(
                *batches.unpack_lists(token_ids)
            )
        return columns

    def _own_pieces(
        self, chunk: str, chunk_no: int, is_last: bool
    ) -> tuple[list[str], bool]:
        """Return the pre-tokens between the chunk's boundaries, and whether its end is valid."""
        start = _find_chunk_boundary(chunk[: self._overlap]) if chunk_no else 0
        pieces = _PRE_TOKEN_PATTERN.findall(chunk, start)
        if is_last:
            return pieces, True
        stop = self._chunk_chars + _find_chunk_boundary(chunk[self._chunk_chars :])
        num_stable = len(pieces) - _UNSTABLE_PRE_TOKENS
        end = len(chunk)
        while end > stop:
            end -= len(pieces.pop())
        if end == stop and len(pieces) <= num_stable:
            return pieces, True
        # Fall back to single characters so that `stitch` can recover the text and re-encode it.
        return list(chunk[start:stop]), False

    def _ids(self, pieces: list[list[str]]) -> pa.Array:
        flat_pieces = pa.array(list(chain.from_iterable(pieces)), pa.string())
        return batches.pack_lists(
            *self._encode(
                flat_pieces, batches.lengths_to_offsets(list(map(len, pieces)))
            )
        )


def _find_chunk_boundary(overlap_text: str) -> int:
    """Return the last stable pre-token boundary in the overlap. Both chunks compute the same one."""
    return len(overlap_text) - sum(
        map(len, _PRE_TOKEN_PATTERN.findall(overlap_text)[-_UNSTABLE_PRE_TOKENS:])
    )
