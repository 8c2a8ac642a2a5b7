"""Load the detector for a log, regardless of its model type."""

from pyspark.sql import DataFrame, SparkSession

from logsentry.models.detector import (
    Detector,
    load_stored_db_detector,
    load_stored_web_detector,
)
from logsentry.models.training import TrainedModel
from logsentry.sources.channels import WEB, Channel
from logsentry.sources.logs import LogStore
from logsentry.sources.lookups import read_allowlist
from logsentry.sources.tables import VersionLog, version_number

MODEL_TABLES = ("model_weights", "class_labels", "uri_vocabulary", "agent_allowlist")
_LINEAR_MODEL_METADATA = {"is_linear": True}


def save_revision(spark: SparkSession, model_dir: str, **tables: DataFrame) -> None:
    """Atomically publish MODEL_TABLES as a new revision.

    Omitted tables are copied from the previous revision.
    """
    versions = VersionLog(spark, model_dir)
    previous = versions.latest()
    version = versions.draft()
    if (
        tables.keys() - set(MODEL_TABLES)
        or not previous
        and len(tables) < len(MODEL_TABLES)
    ):
        raise ValueError(f"a revision consists of {', '.join(MODEL_TABLES)}")
    for name in MODEL_TABLES:
        if name not in tables:
            tables[name] = LogStore(spark, versions.folder(previous)).table(name)
        tables[name].write.parquet(f"{versions.folder(version)}/{name}.parquet")
    versions.publish(version, _LINEAR_MODEL_METADATA)


def load_detector(
    spark: SparkSession,
    data_dir: str,
    channel: Channel,
    model_dir: str | None = None,
    legacy: bool = False,
) -> Detector:
    """Load the detector for the web or database log.

    `model_dir` contains either a model saved by a training job or the tables of a linear model,
    versioned or unversioned. If it is omitted, those tables are read from `data_dir`. Set `legacy`
    if the linear model expects the first-generation features.
    """
    return ReloadingDetector(spark, data_dir, channel, model_dir, legacy)()


class ReloadingDetector:
    """Like `load_detector`, but for long-running jobs: each call returns the latest detector.

    After a call, `revision` is the version number of the loaded model, or None if unversioned.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        channel: Channel,
        model_dir: str | None = None,
        legacy: bool = False,
    ) -> None:
        self.channel, self.revision = channel, None
        self._logs = LogStore(spark, data_dir)
        self._models = LogStore(spark, model_dir or data_dir)
        self._versions = VersionLog(spark, self._models.root)
        self._legacy = legacy
        self._stamps = self._detector = None

    def __call__(self) -> Detector:
        """Return the cached detector, reloading it if any of its files has changed."""
        version = self._versions.latest()
        if version:
            cache_key = [version, self._logs.stamp("agent_allowlist")]
        else:
            cache_key = [self._models.stamp(name) for name in MODEL_TABLES]
        if cache_key != self._stamps:
            self._detector, self._stamps = self._load(version), cache_key
            self.revision = version and version_number(version)
        return self._detector

    def _load(self, version: str | None) -> Detector:
        spark = self._models.spark
        model_dir = self._models.root
        if version is None or self._versions.details(version) == _LINEAR_MODEL_METADATA:
            model_store = (
                LogStore(spark, self._versions.folder(version))
                if version
                else self._models
            )
            loader = (
                load_stored_web_detector
                if self.channel == WEB
                else load_stored_db_detector
            )
            return loader(model_store, self._legacy)
        if self._legacy:
            raise ValueError(
                f"the model in {model_dir} was trained on the current features"
            )
        model = TrainedModel.load(spark, model_dir)
        if model.log_type != (expected_log_type := self.channel.name):
            raise ValueError(
                f"{model_dir} holds a model for {model.log_type}, not {expected_log_type}"
            )
        return model.detector(
            read_allowlist(self._logs) if self.channel == WEB else None
        )
