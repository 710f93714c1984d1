"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from table_checks import data_root, duck_for

SF = "sf0.01"


@pytest.fixture(scope="session")
def tables_dir() -> str:
    return os.path.join(data_root(), SF)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="dimkit-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("dimkit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck(tables_dir):
    con = duck_for(tables_dir)
    yield con
    con.close()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """The smallest tables, for restart tests that write one folder per landing date."""
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def small_duck(small_dir):
    con = duck_for(small_dir)
    yield con
    con.close()
