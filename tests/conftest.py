"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests.support.odd_tables import write_edge_case_tables
from tests.support.session import start_session


def _sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    session = start_session()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    """Sample data directory with about 4,000 trades over two years."""
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Sample data directory with about 40,000 trades over two years."""
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of small edge-case tables with nulls, duplicates, hot keys and unusual strings."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def setting(spark):
    """Override Spark configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
