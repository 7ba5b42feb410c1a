"""Shared fixtures: a local Spark session and the folders of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _tables_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def tables_root() -> str:
    return _tables_root()


@pytest.fixture(scope="session")
def sf001(tables_root) -> str:
    return f"{tables_root}/sf0.001"


@pytest.fixture(scope="session")
def sf01(tables_root) -> str:
    return f"{tables_root}/sf0.01"


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tierlake-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tierlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        # Test tables are tiny: keep one shuffle partition per core so writes
        # to many folders run in parallel instead of in one merged task.
        .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="tierlake-test-")
