"""Shared fixtures: one local Spark session, UTC, with a checkpoint folder."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    # This setting can't change once the session runs.
    session = (
        SparkSession.builder.master("local[4]")
        .appName("market-pulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="mp-test-ckpt-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def tmp_root():
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="mp-test-")


@pytest.fixture(scope="session")
def sf001():
    from compare import data_dir

    return data_dir("sf0.01")
