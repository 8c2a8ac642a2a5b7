"""Predictors: steps that add a `class_id` to a batch or streaming DataFrame of features."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    lit,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import LongType

from logsentry.functions.text import collection_literal

BIAS = "bias"


def input_array(inputs: Mapping[str, Column]) -> Column:
    """Assemble the model inputs, in order, into an array of doubles."""
    return array(*inputs.values()).cast("array<double>")


@dataclass(frozen=True)
class LinearPredictor:
    """Linear classifier that predicts the highest-scoring class, breaking ties by lowest class id.

    `weights` maps each class to its weights by feature name, and `inputs` maps feature names to
    columns. Features missing from `inputs` are treated as 0. Scores are plain column expressions,
    so scoring needs no join.
    """

    weights: Mapping[int, Mapping[str, float]]
    inputs: Mapping[str, Column]

    def class_scores(self) -> dict[int, Column]:
        """Return the score expression for each class, sorted by class id."""
        return {
            class_id: self._score(self.weights[class_id])
            for class_id in sorted(self.weights)
        }

    def __call__(self, features: DataFrame) -> DataFrame:
        """Add the predicted `class_id` and its `score`; both are null if there are no classes."""
        scores = self.class_scores()
        scored_classes = zip_with(
            array(*scores.values()).cast("array<double>"),
            collection_literal(list(scores), "array<bigint>"),
            lambda score, class_id: struct(
                -score, class_id.alias("id"), score.alias("score")
            ),
        )
        output_columns = {"class_id": col("_best.id"), "score": col("_best.score")}
        return (
            features.withColumn("_best", array_min(scored_classes))
            .withColumns(output_columns)
            .drop("_best")
        )

    def _score(self, weights: Mapping[str, float]) -> Column:
        products = [
            value * float(weights[name])
            for name, value in self.inputs.items()
            if weights.get(name)
        ]
        return _pairwise_sum([lit(float(weights.get(BIAS, 0))), *products])


@dataclass(frozen=True)
class RulePredictor:
    """Classifier that applies the first matching `(condition, class id)` rule."""

    rules: Sequence[tuple[Column, int]]
    otherwise: int = 0

    def __call__(self, features: DataFrame) -> DataFrame:
        """Add `class_id`."""
        matches = [when(condition, class_id) for condition, class_id in self.rules]
        class_id = coalesce(*matches, lit(self.otherwise))
        return features.withColumn("class_id", class_id.cast("long"))


@dataclass(frozen=True)
class PythonPredictor:
    """Wraps any Python model whose `predict` maps a feature matrix to class ids.

    `load` returns the model and is called once per Python worker. Rows are passed to the model in
    Arrow batches.
    """

    load: Callable[[], object]
    inputs: Mapping[str, Column]
    batch_size: int = 10_000

    def __call__(self, features: DataFrame) -> DataFrame:
        """Add `class_id`."""
        load_model = self.load
        predict_udf = predict_batch_udf(
            lambda: load_model().predict,
            return_type=LongType(),
            batch_size=self.batch_size,
            input_tensor_shapes=[[len(self.inputs)]],
        )
        return features.withColumn("class_id", predict_udf(input_array(self.inputs)))


def _pairwise_sum(terms: Sequence[Column]) -> Column:
    """Sum terms pairwise to keep the expression tree shallow for models with many weights."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return _pairwise_sum(terms[:middle]) + _pairwise_sum(terms[middle:])
