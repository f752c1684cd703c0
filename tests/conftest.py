"""Shared fixtures for the Spark session and site datasets."""

from __future__ import annotations

import os
from contextlib import ExitStack

import pytest

from readnext.session import build_session
from tests import sites


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "4g",
        # Test inputs are too small to justify the overhead of the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a Spark SQL config value for the rest of the test."""
    with ExitStack() as stack:

        def set_conf(name: str, value: str) -> None:
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)

        yield set_conf


def shared_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_site() -> str:
    return shared_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_site() -> str:
    return shared_data_dir("sf0.01")


@pytest.fixture(scope="session")
def dirty_site() -> str:
    """Return the path to a copy of the shared tables with nulls, duplicate rows and duplicate keys."""
    if not os.path.isdir(data_dir := shared_data_dir("odd")):
        pytest.skip(f"{data_dir} does not exist")
    return data_dir


@pytest.fixture(scope="session")
def odd_site(tmp_path_factory) -> str:
    return sites.write_site(
        tmp_path_factory.mktemp("odd"), sites.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_site(tmp_path_factory) -> str:
    return sites.write_site(tmp_path_factory.mktemp("empty"), {})
