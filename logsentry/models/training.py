"""Train MLlib attack classifiers on analyst verdicts."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit, pmod

from logsentry.functions.text import string_array_literal
from logsentry.functions.times import DAY, window_index
from logsentry.models.detector import Detector, db_detector, sql_inputs, web_detector
from logsentry.models.predictors import input_array
from logsentry.models.saved import load_model, save_model
from logsentry.operators.requests import (
    fit_ports,
    fit_vocabulary,
    collect_ports,
    web_model_inputs,
    with_text_features,
)
from logsentry.session import run_concurrently
from logsentry.sources.channels import DATABASE, WEB
from logsentry.sources.lookups import MAX_CLASSES
from logsentry.sources.scratch import collect_bounded, stage

SEED = 1
N_FOLDS = 3

Learner = Callable[[], Estimator]

# With the default family, MLlib would predict a second class even on single-class training data.
_LINEAR_LEARNER = partial(LogisticRegression, family="multinomial", maxIter=20)

DB_LEARNER = partial(DecisionTreeClassifier, maxDepth=8, seed=SEED)
# Web attacks show up in a few of many terms. A linear model combines such sparse features best.
WEB_LEARNER = partial(_LINEAR_LEARNER, regParam=0.01)
DB_CANDIDATES = (
    DB_LEARNER,
    partial(RandomForestClassifier, numTrees=10, maxDepth=8, seed=SEED),
    partial(_LINEAR_LEARNER, regParam=0.001),
)


@dataclass(frozen=True)
class TrainedModel:
    """A fitted classifier and its inference metadata. A label's index is its class id."""

    log_type: str
    classifier: PipelineModel
    labels: Sequence[str]
    ports: Sequence[str] = field(default_factory=list)
    vocabulary: Sequence[str] = field(default_factory=list)

    def inputs(self) -> dict[str, Column]:
        """Return the classifier's input columns by name, in feature order."""
        is_web = self.log_type == WEB.name
        return web_model_inputs(self.ports, self.vocabulary) if is_web else sql_inputs()

    def predict(self, features: DataFrame) -> DataFrame:
        """Add the predicted `class_id` to each feature row."""
        inputs_df = features.withColumn("_inputs", input_array(self.inputs()))
        return _with_class_id(inputs_df, self.classifier).drop("_inputs")

    def detector(self, allowlist: DataFrame | None = None) -> Detector:
        """Build a detector that uses this model. Web models require `allowlist`."""
        labels = dict(enumerate(self.labels))
        if self.log_type == WEB.name:
            return web_detector(self.predict, labels, allowlist, self.vocabulary)
        return db_detector(self.predict, labels)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier with its feature order, class table, ports and vocabulary."""
        save_model(
            spark,
            path,
            self.classifier,
            log_type=self.log_type,
            features=list(self.inputs()),
            classes=[
                {"class_id": i, "label": label} for i, label in enumerate(self.labels)
            ],
            ports=list(self.ports),
            vocabulary=list(self.vocabulary),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TrainedModel":
        """Load a saved model. Raise ValueError if its features differ from this version's."""
        classifier, meta = load_model(spark, path)
        labels = [entry["label"] for entry in meta["classes"]]
        model = cls(
            meta["log_type"], classifier, labels, meta["ports"], meta["vocabulary"]
        )
        if list(model.inputs()) != meta["features"]:
            raise ValueError(f"the model at {path} was trained on other features")
        return model


class FoldScore(NamedTuple):
    """The cross-validation result of one candidate on one held-out fold."""

    candidate: int
    fold: int
    n_train: int
    n_test: int
    n_correct: int


def train_db_model(
    examples: DataFrame, learner: Learner = DB_LEARNER
) -> TrainedModel | None:
    """Train a model to predict `label` from SQL features. Return None if there are no examples."""
    train_df, labels = _aggregate_weighted_examples(examples, sql_inputs())
    return (
        TrainedModel(DATABASE.name, _fit(train_df, labels, learner), labels)
        if labels
        else None
    )


def train_web_model(
    examples: DataFrame, learner: Learner = WEB_LEARNER
) -> TrainedModel | None:
    """Train a model to predict `label` from parsed requests with a request gap and agent flag.

    The ports and vocabulary are also fitted on `examples`, so it is scanned three times.
    """
    ports = collect_ports(fit_ports(examples))
    vocabulary = [row.term for row in sorted(fit_vocabulary(examples).collect())]
    features = with_text_features(examples, vocabulary)
    train_df, labels = _aggregate_weighted_examples(
        features, web_model_inputs(ports, vocabulary)
    )
    if not labels:
        return None
    return TrainedModel(
        WEB.name, _fit(train_df, labels, learner), labels, ports, vocabulary
    )


def select_db_model(
    examples: DataFrame, candidates: Sequence[Learner] = DB_CANDIDATES
) -> tuple[list[FoldScore], int, TrainedModel | None]:
    """Cross-validate the candidates; return the scores, best candidate's 1-based id and its model.

    Folds are split by day to avoid data leakage: statements from one attack are similar and would
    inflate scores if split across train and test. The best candidate is refit on all examples.
    """
    fold = pmod(window_index("ts", DAY), lit(N_FOLDS)).alias("fold")
    weighted_df, labels = _aggregate_weighted_examples(examples, sql_inputs(), fold)
    sizes = dict(weighted_df.groupBy("fold").sum("_weight").collect())
    total = sum(sizes.values())

    def score_fold(candidate_id: int, fold_id: int) -> FoldScore:
        is_test = col("fold") == fold_id
        classifier = _fit(
            weighted_df.filter(~is_test), labels, candidates[candidate_id - 1]
        )
        correct = _with_class_id(weighted_df.filter(is_test), classifier).filter(
            "class_id = _class"
        )
        n_correct = correct.agg(F.sum("_weight")).first()[0] or 0
        return FoldScore(
            candidate_id, fold_id, total - sizes[fold_id], sizes[fold_id], n_correct
        )

    candidate_ids = range(1, len(candidates) + 1)
    folds = sorted(fold_id for fold_id, size in sizes.items() if size < total)
    trials = [
        partial(score_fold, i, fold_id) for i in candidate_ids for fold_id in folds
    ]
    scores = run_concurrently(examples.sparkSession, trials)
    correct_counts = Counter()
    for score in scores:
        correct_counts[score.candidate] += score.n_correct
    best_id = max(candidate_ids, key=lambda candidate_id: correct_counts[candidate_id])
    if not labels:
        return scores, best_id, None
    classifier = _fit(weighted_df, labels, candidates[best_id - 1])
    return scores, best_id, TrainedModel(DATABASE.name, classifier, labels)


def _aggregate_weighted_examples(
    examples: DataFrame, inputs: Mapping[str, Column], *keys: Column
) -> tuple[DataFrame, list[str]]:
    """Aggregate duplicate examples into weighted rows so each training pass reads less data."""
    weighted_df = stage(
        examples.groupBy(*keys, "label", input_array(inputs).alias("_inputs")).agg(
            count("*").alias("_weight")
        )
    )
    label_rows = collect_bounded(
        weighted_df.select("label").distinct(), MAX_CLASSES, "labels"
    )
    labels = sorted(row.label for row in label_rows)
    class_id = array_position(string_array_literal(labels), col("label")) - 1
    return weighted_df.withColumn("_class", class_id.cast("double")), labels


def _fit(df: DataFrame, labels: Sequence[str], learner: Learner) -> PipelineModel:
    # Declaring the class count lets MLlib train on data with missing classes or only one class.
    meta = {"ml_attr": {"type": "nominal", "num_vals": max(len(labels), 2)}}
    train_df = df.withColumn("_vector", array_to_vector("_inputs")).withMetadata(
        "_class", meta
    )
    estimator = learner().setParams(
        featuresCol="_vector",
        labelCol="_class",
        weightCol="_weight",
        predictionCol="class_id",
        rawPredictionCol="",
        probabilityCol="",
    )
    return PipelineModel([estimator.fit(train_df)])


def _with_class_id(df: DataFrame, classifier: PipelineModel) -> DataFrame:
    predictions = classifier.transform(
        df.withColumn("_vector", array_to_vector("_inputs"))
    )
    return predictions.withColumn("class_id", col("class_id").cast("long")).drop(
        "_vector"
    )
