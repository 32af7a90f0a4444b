"""Shared fixtures: one local Spark session and the landed test tables."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("carestar-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="carestar-tests-"))
    yield session


@pytest.fixture(scope="session")
def small(spark) -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def medium(spark) -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd(spark) -> str:
    """Small tables with NULLs, repeated rows and repeated keys."""
    return str(data_root().parent / "odd") if (data_root().parent / "odd").exists() else str(data_root() / "odd")
