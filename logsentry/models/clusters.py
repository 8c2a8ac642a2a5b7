"""Unsupervised clustering of web clients by behaviour."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from logsentry.functions import http
from logsentry.functions.text import to_flag, has_value
from logsentry.models.training import SEED

SHARE_COLUMNS = ("error_share", "query_share", "odd_method_share")


def aggregate_client_behaviour(requests: DataFrame) -> DataFrame:
    """Compute each client's request count and error, query string and non-standard method rates."""
    flags = [
        to_flag(http.is_error(col("status"))),
        to_flag(has_value(col("uri_query"))),
        http.unusual_method(col("method")),
    ]
    return (
        requests.filter(col("client_ip").isNotNull())
        .select("event_key", "client_ip", *flags)
        .toDF("event_key", "client_ip", *SHARE_COLUMNS)
        .distinct()
        .groupBy("client_ip")
        .agg(
            count("*").alias("n_requests"),
            *(avg(name).alias(name) for name in SHARE_COLUMNS)
        )
    )


def fit_clusters(clients: DataFrame, n_clusters: int = 5) -> PipelineModel | None:
    """Fit k-means on SHARE_COLUMNS, collapsing identical feature vectors into weighted points."""
    if clients.isEmpty():
        return None
    assembler = VectorAssembler(inputCols=list(SHARE_COLUMNS), outputCol="_vector")
    points = assembler.transform(clients.groupBy(*SHARE_COLUMNS).count())
    kmeans = KMeans(
        k=n_clusters,
        featuresCol="_vector",
        weightCol="count",
        predictionCol="cluster_id",
        seed=SEED,
        # The block solver fails when there are fewer distinct points than clusters.
        solver="row",
    )
    return PipelineModel([assembler, kmeans.fit(points)])


def assign_clusters(clients: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the `cluster_id` of the nearest centroid, including for clients unseen in training."""
    return model.transform(clients).drop("_vector")
