import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tallyhouse.session import build_session
from tallyhouse.sources.files import Location
from tallyhouse.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import (
    LARGE_DATA_SIMULATION_CONF,
    changed_settings,
    write_data_folder,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # Thousands of tiny jobs generate a lot of code, and each file written spawns a process.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a time zone with DST to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the folder containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings until the end of the test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_DATA_SIMULATION_CONF)


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    """Return an empty folder with a space in its name to catch path escaping bugs."""
    return Location(spark, tmp_path / "a folder")


@pytest.fixture
def warehouse(folder) -> Warehouse:
    return Warehouse(folder)
