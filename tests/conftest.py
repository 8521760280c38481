"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from holdfast.session import build_session
from holdfast.sources.workspace import Workspace
from tests import awkward_tables, worked


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "12g",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        # AQE would otherwise coalesce small results into one partition and hide bugs at partition boundaries.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def supplied_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def spoiled_tables(tiny_tables, tmp_path_factory) -> str:
    return awkward_tables.write_dirty_tables(
        tiny_tables, tmp_path_factory.mktemp("spoiled")
    )


@pytest.fixture(scope="session")
def empty_tables(tiny_tables, tmp_path_factory) -> str:
    return awkward_tables.write_empty_tables(
        tiny_tables, tmp_path_factory.mktemp("empty")
    )


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def tables_of(tiny_tables, tmp_path_factory):
    """Return a factory that writes the given tables to a new data directory."""
    return lambda **tables: worked.write_tables(
        tiny_tables, tmp_path_factory.mktemp("worked"), **tables
    )


@pytest.fixture
def large_table_session(spark):
    """Return a session that simulates large tables, with automatic broadcast joins off and a 1 KB skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return session
