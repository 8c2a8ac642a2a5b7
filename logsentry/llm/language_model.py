"""Scoring texts with a causal self-attention language model over subword ids.

A text is its words, with A-Z in lower case, each encoded after a space, and then an end token.
The softmax is factored by classes of tokens (Goodman, 2001): the network predicts the next token's
class, and the token's share of that class comes from the counts of the whole corpus.

Training covers every token of every training document. The documents are dealt into shards, each
task improves a copy of the network on one shard, and the copies are averaged after each wave of
shards (McDonald, Hall and Mann, 2010).
"""

from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
import tiktoken
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from logsentry.llm import batches
from logsentry.llm.attention import Architecture, WindowForwardPass
from logsentry.llm.bpe import Vocabulary
from logsentry.llm.corpus import text_or_empty
from logsentry.llm.learning import Adam, named_views, sum_vectors
from logsentry.llm.pieces import CachedPieceEncoder

_WINDOWS_PER_STEP = 192
# A word is merged in stretches of bounded length, which keeps encoding linear in its length.
_TEXT_CHUNK_PATTERN = r"(?s).{1,64}"


def subword_ids(vocabulary: Vocabulary) -> Column:
    """The whole `text` as packed ids. Null and empty texts are just their end.

    Stage this column if it is to be both learned from and scored.
    """
    encoding = tiktoken.Encoding(
        "words",
        pat_str=_TEXT_CHUNK_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    encode = CachedPieceEncoder(
        lambda words: (encoding.encode_ordinary(" " + word) for word in words)
    )
    end_id = _end_id(vocabulary)

    def pack(batch: pa.Array) -> pa.Array:
        ids, bounds = encode(*batches.split_words(batch))
        ids = np.insert(ids.astype(np.min_scalar_type(end_id)), bounds[1:], end_id)
        bounds = ids.itemsize * (bounds + np.arange(len(bounds)))
        return batches.pack_strings(ids.tobytes(), bounds, pa.binary())

    return batches.batch_udf(pack, "binary", 2 * batches.LARGE_BATCH_SIZE)(
        text_or_empty()
    )


@dataclass(frozen=True)
class LanguageModel:
    """The network's weights and, for each id, its embedding, its class and its share of that."""

    architecture: Architecture
    end_id: int
    embedding_of: np.ndarray
    class_of: np.ndarray
    log10_share: np.ndarray
    weights: np.ndarray

    def score(self, packed_ids: Column | str) -> Column:
        """The log10 probability of a whole text, given as `subword_ids`."""

        def scores(batch: pa.Array) -> np.ndarray:
            ids, bounds = _unpack_ids(batch, self.end_id)
            return batches.segment_sums(self.token_scores(ids, bounds), bounds)

        return batches.batch_udf(scores, "double")(packed_ids)

    def token_scores(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The log10 probability of each token of some texts, given the tokens before it."""
        model = named_views(self.weights, self.architecture.shapes())
        windows = _ContextWindows(self, ids, bounds)
        parts = []
        for start in range(0, len(windows), _WINDOWS_PER_STEP):
            inputs, targets, counted = windows[start : start + _WINDOWS_PER_STEP]
            network = WindowForwardPass(self.architecture, model, inputs)
            parts.append(network.log10_probabilities(targets)[counted])
        return np.concatenate(parts) + self.log10_share.take(ids)


def fit_language_model(
    documents: DataFrame,
    vocabulary: Vocabulary,
    architecture: Architecture = Architecture(),
    epochs: int = 1,
    waves: int = 3,
    tokens_per_shard: int = 1 << 21,
    learning_rate: float = 0.03,
) -> LanguageModel:
    """Train on all of `documents`, which have a `doc_id` and their `subword_ids` as `ids`.

    An epoch has `waves` waves, and the learning rate falls to zero over all of them. Shards are
    dealt by hash, so the model does not depend on how the input is partitioned. Repeated rows
    count as often as they occur. Without documents all ids are equally likely.
    """
    counts = _count_subwords(documents.select("ids"), _end_id(vocabulary))
    model = _init_unigram_model(architecture, vocabulary, counts)
    shards = max(1, ceil(counts.sum() / waves / tokens_per_shard))
    dealt = documents.select("ids", xxhash64("doc_id", "ids").alias("draw"))
    dealt = dealt.withColumn("shard", pmod("draw", lit(waves * shards)))
    rates = np.linspace(learning_rate, 0, epochs * waves + 1).tolist()
    for wave in range(epochs * waves):
        own = dealt.filter(col("shard") % waves == wave % waves)
        model = _train_round(
            model, own.repartition(shards, "shard"), rates[wave], rates[wave + 1]
        )
    return model


class _ContextWindows:
    """The overlapping windows of some texts. Before its start, a text is padded with end ids."""

    def __init__(
        self, model: LanguageModel, ids: np.ndarray, bounds: np.ndarray
    ) -> None:
        window = model.architecture.window
        stride = model.architecture.stride
        padding = window - stride + 1
        gaps = np.append(np.repeat(bounds[:-1], padding), np.full(stride, bounds[-1]))
        stream = np.insert(ids, gaps, model.end_id)
        self._inputs = sliding_window_view(model.embedding_of.take(stream), window)
        self._targets = sliding_window_view(
            model.class_of.take(stream)[padding:], stride
        )
        window_bounds = batches.lengths_to_offsets(-(-np.diff(bounds) // stride))
        text_of = batches.segment_ids(window_bounds)
        first_targets = bounds[text_of] + stride * batches.segment_positions(
            window_bounds
        )
        self._starts = first_targets + padding * text_of
        self._targets_left = bounds[text_of + 1] - first_targets

    def __len__(self) -> int:
        return len(self._starts)

    def __getitem__(
        self, rows: slice | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The windows' inputs, their flattened targets, and which of these lie within the text."""
        starts = self._starts[rows]
        counted = np.arange(self._targets.shape[1]) < self._targets_left[rows, None]
        return self._inputs[starts], self._targets[starts].ravel(), counted.ravel()


def _end_id(vocabulary: Vocabulary) -> int:
    return len(vocabulary.tokens)


def _unpack_ids(packed: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    (data, bounds), kind = batches.unpack_strings(packed), np.min_scalar_type(end_id)
    return np.frombuffer(data, kind), bounds // kind.itemsize


def _count_subwords(documents: DataFrame, end_id: int) -> np.ndarray:
    def count(batch: pa.RecordBatch) -> dict:
        sums = np.bincount(_unpack_ids(batch["ids"], end_id)[0])
        return {"id": np.flatnonzero(sums), "n": sums[sums > 0]}

    partial = batches.map_batches(
        documents, count, "id long, n long", batches.LARGE_BATCH_SIZE, "ids"
    )
    sums = partial.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(sums["id"].to_numpy(), sums["n"].to_numpy(), end_id + 1)


def _init_unigram_model(
    architecture: Architecture, vocabulary: Vocabulary, counts: np.ndarray
) -> LanguageModel:
    """The model that gives each id its share of the counts plus one, whatever the context.

    The end has class 0. Ids that begin a word and ids that continue one each share half of the
    other classes, in order of frequency. Every id that was counted has its own embedding. The rest,
    of which nothing can be learned, share one for beginning and one for continuing a word.
    """
    n_seen = int(np.count_nonzero(counts[:-1]))
    counts = counts + 1
    architecture = replace(
        architecture, embeddings=max(architecture.embeddings, 3 + n_seen)
    )
    begins_word = np.array(
        [token.startswith(b" ") for token in vocabulary.tokens.to_pylist()]
    )
    by_frequency = np.argsort(-counts[:-1], kind="stable")
    class_of = np.zeros(len(counts), np.int32)
    for begins, classes in enumerate(
        np.array_split(np.arange(1, architecture.classes), 2)
    ):
        members = by_frequency[begins_word[by_frequency] == begins]
        for used, number in enumerate(classes):
            fair_share = counts[members].sum() / (len(classes) - used)
            size = max(
                1, np.searchsorted(np.cumsum(counts[members]), fair_share, "right")
            )
            class_of[members[:size]], members = number, members[size:]
    embedding_of = np.append(1 + begins_word, 0).astype(np.int32)
    embedding_of[by_frequency[:n_seen]] = 3 + np.arange(n_seen)
    class_counts = np.bincount(class_of, counts, architecture.classes)
    log10_share = np.log10(counts / class_counts[class_of])
    weights = architecture.initial_weights(class_counts / counts.sum())
    end_id = _end_id(vocabulary)
    return LanguageModel(
        architecture, end_id, embedding_of, class_of, log10_share, weights
    )


def _extract_submodel(
    model: LanguageModel, ids: np.ndarray
) -> tuple[LanguageModel, np.ndarray]:
    """A copy with only the embeddings of `ids`, and which of the model's weights it has.

    The others get no gradient from these ids, so no training step needs to go over them.
    """
    is_used = np.arange(model.architecture.embeddings) < 4
    is_used[model.embedding_of.take(ids)] = True
    is_kept = np.ones(len(model.weights), bool)
    named_views(is_kept, model.architecture.shapes())["embedding"][:] = is_used[:, None]
    return (
        replace(
            model,
            architecture=replace(model.architecture, embeddings=int(is_used.sum())),
            embedding_of=(np.cumsum(is_used, dtype=np.int32) - 1).take(
                model.embedding_of
            ),
            weights=model.weights[is_kept],
        ),
        is_kept,
    )


def _train_round(
    model: LanguageModel, rows: DataFrame, first_rate: float, last_rate: float
) -> LanguageModel:
    """Train a copy on each shard, and average the copies, weighted by their tokens."""

    def train(shard: pa.Table) -> pa.Table:
        ids, bounds = _unpack_ids(
            shard.sort_by("draw")["ids"].combine_chunks(), model.end_id
        )
        own, is_kept = _extract_submodel(model, ids)
        windows = _ContextWindows(own, ids, bounds)
        views = named_views(own.weights, own.architecture.shapes())
        optimizer = Adam(own.weights)
        order = np.random.default_rng(0).permutation(len(windows))
        steps = np.split(order, range(_WINDOWS_PER_STEP, len(order), _WINDOWS_PER_STEP))
        for chosen, rate in zip(
            steps, np.linspace(first_rate, last_rate, len(steps) + 1).tolist()
        ):
            inputs, targets, counted = windows[chosen]
            network = WindowForwardPass(own.architecture, views, inputs)
            optimizer.step(network.gradient(targets, counted), rate)
        weights = model.weights.astype(np.float64)
        weights[is_kept] = own.weights
        return pa.table({"vector": [np.append(weights, 1) * len(ids)]})

    copies = rows.groupBy("shard").applyInArrow(train, "vector array<double>")
    sums = sum_vectors(copies, len(model.weights) + 1)
    return (
        replace(model, weights=(sums[:-1] / sums[-1]).astype(np.float32))
        if sums[-1]
        else model
    )
