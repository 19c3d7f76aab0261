"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from ledger_risk.runtime import build_session, session_settings
from tests.awkward_data import write_edge_case_dataset
from tests.support import LARGE_SCALE_CONF, write_data_folder

# The tests run many tiny plans, for which the optimising JIT compiler is not worth its overhead.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force small inputs through the large-scale code paths."""
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Return the path to a realistic one-month dataset of about 100 accounts."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic one-month dataset of about 1,000 accounts, enough to train on."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))
