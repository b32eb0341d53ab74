import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support.huge import huge_data_paths
from tests.support.odd_market import write_edge_case_market_data
from tickloom.session import build_session

# The time zone is deliberately far from UTC: results must not depend on it.
_SESSION_CONFIG = {
    "spark.sql.session.timeZone": "Pacific/Chatham",
    "spark.sql.shuffle.partitions": "2",
    "spark.driver.memory": "3g",
    "spark.buffer.pageSize": "2m",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("local[4]", _SESSION_CONFIG)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_market_data(str(tmp_path_factory.mktemp("odd-market")))


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with huge_data_paths(spark):
        yield


@pytest.fixture(params=["sample", "odd-as-if-huge"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Provide sample data with default settings, or edge-case market data with large-scale code paths forced."""
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    request.getfixturevalue("as_if_huge")
    return request.getfixturevalue("odd_dir")
