"""Shared fixtures: one local Spark session and DuckDB views over the tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "0.01") -> str:
    return os.path.join(data_dir(), f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="rivulet-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("rivulet-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch)
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    from rivulet.session import tune

    tune(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables01():
    return sf_dir("0.01")


@pytest.fixture(scope="session")
def tables001():
    return sf_dir("0.001")
