"""The largest of the test table folders, for held-out accuracy."""

import os

import pytest


@pytest.fixture(scope="session")
def sf1(sf01) -> str:
    return os.path.join(os.path.dirname(sf01), "sf0.1")
