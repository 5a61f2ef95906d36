"""Where the tests find the tables they read."""

from __future__ import annotations

import os

import pytest


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1, which ``TEST_DATA_DIR`` names."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")
