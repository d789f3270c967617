"""Shared fixtures: one local Spark session for the whole run, with its own fresh
checkpoint folder, and the folder of bundled tables taken from TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from tabloom.core import default_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="tabloom-test-")
    session = default_session("tabloom-tests", cores="4", shuffle_partitions=8, checkpoint_dir=folder)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
