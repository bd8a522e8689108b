"""Fixtures for the shared Spark session, per-test warehouses and raw input tables."""

from __future__ import annotations

import os
import uuid
from functools import partial
from pathlib import Path

import pytest

from strata.session import build_session
from strata.sources.inline import inline_table
from strata.storage.warehouse import Warehouse
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("strata tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from rows and a DDL schema."""
    return partial(inline_table, spark)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}")


@pytest.fixture
def restarted(spark, warehouse):
    """Simulate a process restart by reopening the warehouse's files with an empty catalog."""
    return Warehouse(spark, warehouse.root, f"test_{uuid.uuid4().hex}")


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides Spark config values for the duration of a test."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(set_conf):
    """Disable automatic broadcast joins."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(sample_data, tmp_path_factory):
    """Return a directory containing the smallest sample tables plus edge-case rows."""
    raw_dir = tmp_path_factory.mktemp("raw")
    write_edge_case_tables(sample_data / "sf0.001", raw_dir)
    return str(raw_dir)
