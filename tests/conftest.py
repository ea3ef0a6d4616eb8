"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.odd_data import write_edge_case_data
from tests.support.worked import Case
from tillwatch.session import create_local_session
from tillwatch.storage.lakehouse import Lakehouse


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # The test run is too short to benefit from the JVM's optimizing JIT compiler.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    session = create_local_session(
        cores=4, settings={"spark.driver.extraJavaOptions": jvm_options}
    )
    session.sparkContext.setLogLevel("ERROR")
    # Use a zone with daylight saving time to expose any dependence on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory, which holds about 40,000 transactions."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small edge-case dataset and return its directory."""
    return write_edge_case_data(tmp_path_factory.mktemp("odd data"))


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the edge-case and sample data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lakehouse:
    return Lakehouse(spark, tmp_path / "lake")


@pytest.fixture
def case(spark: SparkSession, tmp_path: Path) -> Callable[..., Case]:
    """Return a factory that builds a data directory from hand-written tables."""
    return partial(Case, spark, tmp_path)
