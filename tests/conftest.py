"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import generate_edge_case_logs
from tests.support.logs import write_logs
from tests.support.settings import NO_BROADCAST, configured
from tidemark.operators.balance import SMALL_TABLE_ROWS_SETTING
from tidemark.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "2",
        # Lower the threshold so that small test tables are partitioned like large ones.
        SMALL_TABLE_ROWS_SETTING: "100",
        "spark.driver.memory": "4g",
        # The tests run many tiny jobs, where the optimising JIT compiler's overhead outweighs its benefit.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Results must not depend on the time zone. This one has a half-hour offset and a DST change within the data.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    with configured(spark, NO_BROADCAST):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request: pytest.FixtureRequest) -> None:
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcast")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_logs(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_logs()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_logs(tmp_path_factory.mktemp("empty"))
