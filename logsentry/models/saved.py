"""MLlib model persistence. Each save publishes a new version, so readers never see partial writes."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from logsentry.sources.tables import VersionLog


def save_model(
    spark: SparkSession, path: str, model: PipelineModel, **metadata
) -> None:
    """Save a model with JSON-serialisable metadata, such as its labels."""
    versions = VersionLog(spark, path)
    version = versions.draft()
    model.save(versions.folder(version))
    versions.publish(version, metadata)


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    """Load the latest model saved at `path`, along with its metadata."""
    versions = VersionLog(spark, path)
    latest = versions.latest()
    if latest is None:
        raise FileNotFoundError(f"no model has been saved at {path}")
    return PipelineModel.load(versions.folder(latest)), versions.details(latest)
