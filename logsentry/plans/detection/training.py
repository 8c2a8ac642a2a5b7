"""Jobs that train detectors on analyst verdicts.

The `train_` jobs fit a model on the labelled events before a cutoff, save it under
`<output_dir>/models`, reload it and return its predictions for the remaining labelled events.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from logsentry.models.saved import load_model, save_model
from logsentry.models.text import train_statement_model, with_probability
from logsentry.models.training import (
    TrainedModel,
    select_db_model,
    train_db_model,
    train_web_model,
)
from logsentry.operators.alerts import BENIGN_LABEL
from logsentry.operators.evaluation import (
    join_latest_verdicts,
    compute_precision_recall,
)
from logsentry.operators.requests import (
    NUMERIC_FEATURES,
    parse_requests,
    with_agent_flag,
    with_request_gap,
    with_text_features,
)
from logsentry.operators.statements import (
    SQL_FEATURES,
    extract_line_features,
    split_lines,
)
from logsentry.session import run_concurrently
from logsentry.sources.channels import DATABASE, WEB
from logsentry.sources.logs import LogStore, union_batches
from logsentry.sources.lookups import read_allowlist
from logsentry.sources.scratch import stage
from logsentry.sources.tables import Output

DEFAULT_CUTOFF = datetime(2024, 6, 8, tzinfo=UTC)

_EXAMPLE_COLUMNS = ("event_key", "ts", "label")
_FOLD_SCORES_SCHEMA = "candidate int, fold int, n_train bigint, n_test bigint, n_correct bigint, is_chosen boolean"


def train_db_detector(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a database attack classifier on the eleven SQL features and score the test set."""
    lines = _read_labelled_lines(LogStore(spark, data_dir))
    train_df, test_df = _train_test_split(
        extract_line_features(lines).select(*_EXAMPLE_COLUMNS, *SQL_FEATURES), cutoff
    )
    path = Output(spark, output_dir).path("models/db_detector")
    return _save_and_predict(train_db_model(train_df), path, test_df)


def train_web_detector(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a web classifier, fitting its own vocabulary and port list, and score the test set."""
    store = LogStore(spark, data_dir)
    requests = with_agent_flag(
        parse_requests(store.channel(WEB)), read_allowlist(store)
    )
    input_cols = ["server_port", "status", "uri_query", *NUMERIC_FEATURES[1:]]
    inputs = requests.select("event_key", "ts", "client_ip", "server_time", *input_cols)
    examples = join_latest_verdicts(
        with_request_gap(inputs.distinct()), store.table("verdicts"), WEB.name
    )
    train_df, test_df = _train_test_split(
        examples.select(*_EXAMPLE_COLUMNS, "request_gap", *input_cols), cutoff
    )
    model = train_web_model(train_df)
    features = with_text_features(test_df, model.vocabulary if model else [])
    return _save_and_predict(
        model, Output(spark, output_dir).path("models/web_detector"), features
    )


def train_detector(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train and save both detectors, and report their precision and recall on the test set."""
    jobs = {WEB.name: train_web_detector, DATABASE.name: train_db_detector}
    root = Output(spark, output_dir).root

    def run_job(log_type: str) -> DataFrame:
        return jobs[log_type](spark, data_dir, root, cutoff).withColumn(
            "log_type", lit(log_type)
        )

    predictions = run_concurrently(
        spark, [partial(run_job, log_type) for log_type in jobs]
    )
    return compute_precision_recall(union_batches(*predictions))


def train_sql_text_detector(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a classifier on SQL statement text and return attack probabilities for the test set."""
    lines = split_lines(_read_labelled_lines(LogStore(spark, data_dir)))
    is_attack = (col("label") != BENIGN_LABEL).alias("is_attack")
    train_df, test_df = _train_test_split(
        lines.select("event_key", "ts", is_attack, "query"), cutoff
    )
    if model := train_statement_model(train_df):
        path = Output(spark, output_dir).path("models/sql_text_detector")
        save_model(spark, path, model)
        scored = with_probability(
            test_df, load_model(spark, path)[0], "attack_probability"
        )
    else:
        scored = test_df.withColumn("attack_probability", lit(0.0)).filter(lit(False))
    return scored.select("event_key", "is_attack", "attack_probability")


def select_db_detector(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate a decision tree, a random forest and a linear model, and save the best."""
    examples = extract_line_features(_read_labelled_lines(LogStore(spark, data_dir)))
    scores, best_candidate, model = select_db_model(examples)
    if model:
        model.save(spark, Output(spark, output_dir).path("models/db_detector"))
    return spark.createDataFrame(
        [(*s, s.candidate == best_candidate) for s in scores], _FOLD_SCORES_SCHEMA
    )


def _read_labelled_lines(store: LogStore) -> DataFrame:
    timestamped = store.channel(DATABASE).filter(col("ts").isNotNull())
    lines = join_latest_verdicts(timestamped, store.table("verdicts"), DATABASE.name)
    return lines.select(*_EXAMPLE_COLUMNS, "message").distinct()


def _train_test_split(
    examples: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    staged = stage(examples)
    is_before_cutoff = col("ts") < lit(cutoff)
    return staged.filter(is_before_cutoff), staged.filter(~is_before_cutoff)


def _save_and_predict(
    model: TrainedModel | None, path: str, test_df: DataFrame
) -> DataFrame:
    if model is None:
        return test_df.select("event_key", "label", lit("").alias("prediction")).filter(
            lit(False)
        )
    model.save(test_df.sparkSession, path)
    detector = TrainedModel.load(test_df.sparkSession, path).detector()
    return detector.classify(test_df).select("event_key", "label", "prediction")
