"""Shared fixtures: one local Spark session for the whole test run."""

from __future__ import annotations

import os

import pytest


from pitwall.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[8]", shuffle_partitions=8)
    yield session
    session.stop()
