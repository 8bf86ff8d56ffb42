"""Shared fixtures: a Spark session, the sample tables, and a copy of them with edge cases."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession
from curbtime.session import get_local_session
from curbtime.sources.outputs import OutputFolder
from curbtime.sources.tables import load
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = get_local_session(cores=4, memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    # Wall-clock timestamps must be preserved even in a time zone with DST gaps.
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(data_dir, tmp_path_factory) -> str:
    edge_case_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(data_dir, edge_case_dir)
    return edge_case_dir


@pytest.fixture(scope="session")
def trips(spark, data_dir) -> DataFrame:
    return load(spark, data_dir, "trips")


@pytest.fixture
def output(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "output"))
