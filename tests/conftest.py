"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from roofline.session import build_session


def data_dir(name: str) -> str:
    """A folder of tables below ``TEST_DATA_DIR`` (which must be set)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app="roofline-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roofline-tests-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf_odd() -> str:
    path = data_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row folder next to the scale folders")
    return path
