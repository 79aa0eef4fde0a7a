"""Shared fixtures: one local Spark session and the test-table folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, REPO)
os.environ["PYTHONPATH"] = os.pathsep.join([REPO, os.environ.get("PYTHONPATH", "")])


@pytest.fixture(scope="session")
def spark():
    from riskbands.session import local_session

    work = tempfile.mkdtemp(prefix="run-")
    session = local_session(cores=4, shuffle_partitions=8, checkpoint_dir=f"{work}/checkpoints",
                            memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(tables_root) -> str:
    return os.path.join(tables_root, "sf0.001")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


@pytest.fixture()
def stored(spark, monkeypatch) -> list[list[str]]:
    """The columns of each table that is stored in the checkpoint folder during the test."""
    tables, kind = [], type(spark.range(1))
    checkpoint = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda df, *args, **options: tables.append(df.columns) or checkpoint(df, *args, **options))
    return tables
