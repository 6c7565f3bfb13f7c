"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from mastbook.session import build_session
from tests import mini_network, odd_network
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_folder() -> Path:
    """Return the folder containing the generated tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_folder) -> str:
    """Return the path to a generated dataset with a few hundred stations."""
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def mini(tmp_path_factory) -> str:
    """Return the path to a hand-written dataset with a single site."""
    return write_tables(tmp_path_factory.mktemp("mini"), mini_network.TABLES)


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Return the path to a small dataset with many data quality issues."""
    return write_tables(tmp_path_factory.mktemp("odd"), odd_network.tables(seed=1))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return the path to a dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})
