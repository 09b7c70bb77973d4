"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os

import pytest

from retentio.session import build_session
from testdata_paths import data_root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "retentio-tests", shuffle_partitions=4)
    yield session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    return os.path.join(data_root(), "sf0.01")
