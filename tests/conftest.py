"""Shared fixtures: one local session for the whole run, and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from hirelake.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "hirelake-tests", shuffle_partitions=4,
                            extra={"spark.sql.execution.arrow.maxRecordsPerBatch": "64"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hirelake-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    """A new, empty folder for one test's output."""
    return tempfile.mkdtemp(prefix="hirelake-run-")


def rows(df, *cols):
    """Collected rows as tuples of the given columns, in frame order."""
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
