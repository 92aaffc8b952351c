"""Shared fixtures for the SparkSession and input data directories."""

import os
from contextlib import ExitStack

import pytest

from tests import rough_shop
from tests.event_log import EventLog
from tillhouse.session import build_session


@pytest.fixture(scope="session")
def spark():
    # The tests run many tiny jobs, so startup and compilation time dominate.
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark config values for the duration of the test."""
    with ExitStack() as cleanup:

        def apply_overrides(settings):
            for name, value in settings.items():
                cleanup.callback(spark.conf.set, name, spark.conf.get(name))
                spark.conf.set(name, value)

        yield apply_overrides


@pytest.fixture
def many_tasks(configure):
    """Disable AQE coalescing so small inputs span multiple tasks and files, as large ones do."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def event_log(spark, tmp_path):
    return EventLog(spark, tmp_path / "event-log")


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "tables")


def data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return data_dir("sf0.1")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    return rough_shop.write(tmp_path_factory.mktemp("rough"), rough_shop.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return rough_shop.write(tmp_path_factory.mktemp("empty"), {})
