"""Shared fixtures: one local session for the whole run and the test data folders."""

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from churnwise.session import build_session
    work = tempfile.mkdtemp(prefix="run-")
    session = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "4",
                                              "spark.driver.memory": "6g",
                                              "spark.checkpoint.dir": f"{work}/checkpoints"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
