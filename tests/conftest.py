"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from coppice import get_session
from coppice.session import configured
from tests.awkward import make_edge_case_tables
from tests.support import LARGE_DATA_CONFIG, add_file, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to expose arithmetic that depends on the session time zone.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = get_session("local[4]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with the default config, then with broadcasts disabled and hot keys salted."""
    with configured(spark, LARGE_DATA_CONFIG if request.param == "as_if_large" else {}):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    return make_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(
    awkward: dict[str, list[dict]], tmp_path_factory: pytest.TempPathFactory
) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    for table, rows in awkward.items():
        add_file(folder, table, rows[0::2])
        add_file(folder, table, rows[1::2])
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    write_tables(folder)
    return str(folder)
