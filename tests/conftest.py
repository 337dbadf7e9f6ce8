"""Shared fixtures: one local Spark session and the folder of test tables.

``TEST_DATA_DIR`` names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from panelkit.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="panelkit-test-ckpt-")
    extra = {"spark.checkpoint.dir": ckpt}
    if os.environ.get("PANELKIT_TEST_SESSION_TZ"):
        # results must not depend on the session's time zone
        extra["spark.sql.session.timeZone"] = os.environ["PANELKIT_TEST_SESSION_TZ"]
    session = build_session("local[*]", 8, "panelkit-tests", extra)
    yield session
    session.stop()
