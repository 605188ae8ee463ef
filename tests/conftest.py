"""Shared fixtures: one local Spark session and the folder holding the sample data sets."""

from __future__ import annotations

import os

import pytest

from ratewise.session import build_session, checkpoint_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session("local[4]", app="ratewise-tests", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir(s) is None:
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoint")))
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (and odd), named by TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")
