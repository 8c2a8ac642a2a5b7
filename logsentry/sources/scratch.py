"""Stage intermediate results in shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Row, SparkSession

from logsentry.session import is_local, session_settings
from logsentry.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_STAGING_SETTINGS = {
    # Shuffle files are no longer needed once the staged table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_scoped_staging_folders: ContextVar[list[TemporaryFolder]] = ContextVar(
    "staged_in_scope"
)
_staging_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    If none is configured, fall back to a temporary directory in local mode and raise otherwise.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logsentry-"))
    return sc.getCheckpointDir()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet in the checkpoint directory and read them back.

    This truncates the lineage and gives the planner accurate size statistics, so that a later join
    broadcasts the table only if it is small, and can split skewed keys otherwise.
    """
    return _write(rows, _scoped_staging_folders.get([]))


def stage_within(rows: DataFrame, parent: str) -> DataFrame:
    """Like `stage`, but write under `parent`, which must be accessible to all executors."""
    return _write(rows, _scoped_staging_folders.get([]), parent)


def staged(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to stage its result and delete the intermediate tables it staged."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_scope = _scoped_staging_folders.get([])
        with staging_scope():
            return _write(build(*args, **kwargs), outer_scope)

    return wrapper


def staged_bytes(staged_df: DataFrame) -> int:
    """Return the on-disk size in bytes of a DataFrame returned by `stage`."""
    return _staging_folders[staged_df].size()


def release_staged(staged_df: DataFrame) -> None:
    """Delete the files of a DataFrame returned by `stage`. It must not be read afterwards."""
    _staging_folders.pop(staged_df).discard()


def _write(
    rows: DataFrame, scope: list[TemporaryFolder], parent: str | None = None
) -> DataFrame:
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, parent or get_checkpoint_dir(spark))
    scope.append(folder)
    with session_settings(spark, _STAGING_SETTINGS):
        rows.write.mode("append").parquet(folder.path)
    staged_df = spark.read.schema(rows.schema).parquet(folder.path)
    _staging_folders[staged_df] = folder
    return staged_df


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete tables staged inside the block when it exits, rather than on application exit."""
    folders: list[TemporaryFolder] = []
    token = _scoped_staging_folders.set(folders)
    try:
        yield
    finally:
        _scoped_staging_folders.reset(token)
        for folder in folders:
            folder.discard()


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect values needed to build a plan, such as column names. Raise if they exceed `limit`."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"found more than {limit:,} {description}")
    return collected
