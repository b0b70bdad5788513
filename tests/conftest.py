"""Shared fixtures: one local Spark session, scratch folders."""

from __future__ import annotations

import tempfile

import pytest
from compare import make_session


@pytest.fixture(scope="session")
def spark():
    session = make_session()
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder for files a test writes."""
    return tempfile.mkdtemp(prefix="fleetrecon-test-")
