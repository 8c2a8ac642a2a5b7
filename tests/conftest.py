import os
from pathlib import Path

import pytest

from logsentry.session import get_spark
from logsentry.sources.tables import Output
from tests.support.awkward import generate_edge_case_tables
from tests.support.feeds import FileStreamFeed
from tests.support.logs import MODEL_TABLES, write_input_tables

pytest.register_assert_rewrite("tests.support.results")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a half-hour offset with DST to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = get_spark("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_store(tmp_path_factory):
    """Return a factory that writes the given tables to a new directory and returns its path.

    The small test models are also written, unless overridden.
    """

    def create_store(**tables):
        return write_input_tables(
            tmp_path_factory.mktemp("logs"), **{**MODEL_TABLES, **tables}
        )

    return create_store


@pytest.fixture
def feed(tmp_path):
    return FileStreamFeed(tmp_path / "logs")


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, tmp_path / "output")
