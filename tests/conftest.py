"""Shared fixtures: a local Spark session and the table folders."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession
from table_checks import tables_dir

from fleetlake.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("fleetlake-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.default.parallelism": "8",
                                  "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="fleetlake-tests-"))
    return session


@pytest.fixture(scope="session")
def small() -> str:
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return tables_dir("odd")
