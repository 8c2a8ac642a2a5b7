"""Document quality classifier using attention-based multiple-instance learning.

Each document is a bag of passages, and only bags are labelled. Every passage is encoded, gated
attention (Ilse, Tomczak and Welling, 2018) learns a weight for each passage, and a logistic unit
scores the attention-weighted mean of the encodings.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, octet_length, xxhash64

from logsentry.llm import batches
from logsentry.llm.corpus import select_texts, text_or_empty
from logsentry.llm.learning import Adam, named_views, count_parameters
from logsentry.llm.passages import N_FEATURES, extract_passage_features

_WIDTH, _GATE_WIDTH = 24, 12
PARAMETER_SHAPES = {
    "encoder": (N_FEATURES, _WIDTH),
    "encoder_bias": (_WIDTH,),
    "content": (_WIDTH, _GATE_WIDTH),
    "gate": (_WIDTH, _GATE_WIDTH),
    "attention": (_GATE_WIDTH,),
    "output": (_WIDTH,),
    "output_bias": (1,),
}
_BAGS_PER_STEP = 48
_WEIGHT_DECAY = 3e-4


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: the flattened network weights and the passage length in words."""

    weights: np.ndarray
    passage_words: int

    def score(self) -> Column:
        """Return the probability of label 1, using all passages of `text` and no other column.

        Null and empty texts are scored as one empty passage. Identical texts get identical scores.
        """

        def predict_proba(batch: pa.Array) -> np.ndarray:
            return BagForwardPass(
                self.weights, *extract_passage_features(batch, self.passage_words)
            ).probabilities

        return batches.batch_udf(predict_proba, "double")(text_or_empty())


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    passage_words: int = 48,
    max_documents: int = 8000,
    max_text_bytes: int = 32 << 20,
    steps: int = 800,
) -> QualityModel:
    """Fit a quality model on `(doc_id, quality)` labels, where 1 is good and 0 is bad.

    Training uses a hash-based sample of whole labelled documents, limited to `max_documents` and
    to `max_text_bytes` in total. Labels with a null or without a matching document are ignored,
    multiple labels for a document are averaged, and duplicate documents count once. If there are
    no training examples, every score is 0.5.
    """
    examples = _sample_training_examples(
        documents, labels, passage_words, max_documents, max_text_bytes
    )
    weights = _train(examples, steps)
    # Arrow would otherwise retain the memory of the sample and its copies until the application ends.
    del examples
    pa.default_memory_pool().release_unused()
    return QualityModel(weights, passage_words)


def _train(examples: pa.Table, steps: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    weights = np.zeros(count_parameters(PARAMETER_SHAPES))
    if not len(examples):
        return weights
    values, offsets = batches.unpack_lists(examples["features"])
    features = values.reshape(-1, N_FEATURES)
    offsets = offsets // N_FEATURES
    targets = examples["label"].to_numpy()
    for name, view in named_views(weights, PARAMETER_SHAPES).items():
        if not name.endswith("bias"):
            view[:] = rng.normal(0, len(view) ** -0.5, view.shape)
    optimizer = Adam(weights)
    decay = np.full(len(weights), _WEIGHT_DECAY)
    # Skip weight decay for the attention weights: it would only bias them towards mean pooling.
    named_views(decay, PARAMETER_SHAPES)["attention"][:] = 0
    for step in range(steps):
        bag_ids = rng.integers(len(targets), size=_BAGS_PER_STEP)
        batch_offsets = batches.lengths_to_offsets(
            offsets[bag_ids + 1] - offsets[bag_ids]
        )
        rows = offsets[bag_ids][
            batches.segment_ids(batch_offsets)
        ] + batches.segment_positions(batch_offsets)
        gradient = BagForwardPass(weights, features[rows], batch_offsets).gradient(
            targets[bag_ids]
        )
        optimizer.step(gradient + decay * weights, 0.03 * (1 - step / steps))
    return weights


class BagForwardPass:
    """Forward pass over bags of passages. Bag i spans rows `offsets[i]` to `offsets[i + 1]`."""

    def __init__(
        self, weights: np.ndarray, features: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._model = params = named_views(weights, PARAMETER_SHAPES)
        self._features = features
        self._bag = batches.segment_ids(offsets)
        starts = offsets[:-1]
        self._encoded = np.tanh(features @ params["encoder"] + params["encoder_bias"])
        self._content = np.tanh(self._encoded @ params["content"])
        self._gate = _sigmoid(self._encoded @ params["gate"])
        attention_logits = (self._content * self._gate) @ params["attention"]
        exp_logits = np.exp(
            attention_logits - np.maximum.reduceat(attention_logits, starts)[self._bag]
        )
        self.attention = exp_logits / np.add.reduceat(exp_logits, starts)[self._bag]
        self._pooled = np.add.reduceat(self.attention[:, None] * self._encoded, starts)
        self.probabilities = _sigmoid(
            self._pooled @ params["output"] + params["output_bias"]
        )

    def gradient(self, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean cross-entropy loss over the bags."""
        params = self._model
        encoded = self._encoded
        content = self._content
        gate = self._gate
        errors = (self.probabilities - labels) / len(labels)
        passage_errors = errors[self._bag] * self.attention
        d_attention_logits = passage_errors * (
            (encoded - self._pooled[self._bag]) @ params["output"]
        )
        d_gated = np.outer(d_attention_logits, params["attention"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = np.outer(passage_errors, params["output"])
        d_encoded += d_content @ params["content"].T + d_gate @ params["gate"].T
        d_encoded *= 1 - encoded**2
        gradients = {
            "encoder": self._features.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": d_attention_logits @ (content * gate),
            "output": errors @ self._pooled,
            "output_bias": errors.sum(),
        }
        return np.concatenate([np.ravel(gradients[name]) for name in PARAMETER_SHAPES])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _sample_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    passage_words: int,
    max_documents: int,
    max_bytes: int,
) -> pa.Table:
    """Sample labelled documents and return their `label` and flattened passage `features`."""
    mean_labels = labels.groupBy("doc_id").agg(
        avg(col("quality").cast("double")).alias("label")
    )
    hashed_docs = select_texts(documents).withColumn("draw", xxhash64("doc_id", "text"))
    doc_sizes = hashed_docs.select(
        "doc_id", "draw", octet_length("text").alias("size")
    ).distinct()
    candidates = (
        doc_sizes.join(mean_labels.dropna(), "doc_id")
        .orderBy("draw")
        .take(max_documents)
    )
    labels_by_hash = {}
    for row in candidates:
        if row.size <= max_bytes:
            labels_by_hash[row.draw] = row.label
            max_bytes -= row.size
    sampled_labels = pa.table(
        {
            "draw": pa.array(labels_by_hash, pa.int64()),
            "label": pa.array(labels_by_hash.values(), pa.float64()),
        }
    )
    if not labels_by_hash:
        return sampled_labels

    def featurize(batch: pa.RecordBatch) -> dict:
        features, offsets = extract_passage_features(batch["text"], passage_words)
        flat_features = batches.pack_lists(features.ravel(), offsets * N_FEATURES)
        return {
            "draw": batch["draw"],
            "label": batch["label"],
            "features": flat_features,
        }

    sample = hashed_docs.join(
        broadcast(documents.sparkSession.createDataFrame(sampled_labels)), "draw"
    )
    examples = batches.map_batches(
        sample.dropDuplicates(["draw"]),
        featurize,
        "draw long, label double, features array<float>",
    )
    return examples.toArrow().sort_by("draw")
