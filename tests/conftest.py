"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def _data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from shiftaudit.session import build_session

    session = build_session("local[*]", app_name="shiftaudit-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(_data_root(), "odd")


@pytest.fixture(scope="session")
def duck_small(small_dir):
    from sql_compare import duck
    return duck(small_dir)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    from sql_compare import duck
    return duck(odd_dir)
