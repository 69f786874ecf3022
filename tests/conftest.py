import os
from pathlib import Path

import pytest

from radiolake.session import build_session
from radiolake.sources.locations import Location
from tests.support.archives import build_edge_case_tables, write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("radiolake-tests", "local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the folder containing the supplied archives, one per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory) -> str:
    """Write a small synthetic archive of edge cases and return its path."""
    return write_archive(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session", params=["supplied", "awkward"])
def archive(request) -> str:
    if request.param == "awkward":
        return request.getfixturevalue("awkward_archive")
    return str(request.getfixturevalue("data_dir") / "sf0.01")


@pytest.fixture
def output(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path / "output"))


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
