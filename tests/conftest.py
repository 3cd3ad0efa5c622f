"""Shared fixtures for the Spark session and test archives."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from backflow.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import write_archive

# Excluded from the Spark event log: the task size tests that read it do not need query plans.
PLAN_EVENTS = [
    f"org.apache.spark.sql.execution.ui.SparkListenerSQL{event}"
    for event in ("ExecutionStart", "AdaptiveExecutionUpdate")
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session in a non-UTC time zone to catch time zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.eventLog.enabled", "true")
        .config("spark.eventLog.dir", str(tmp_path_factory.mktemp("events")))
        .config("spark.eventLog.compress", "false")
        .config("spark.eventLog.rolling.enabled", "false")
        .config("spark.eventLog.excludedPatterns", ",".join(PLAN_EVENTS))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    """Create an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sample archives, one per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        message = (
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
        pytest.fail(message, pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical(samples):
    """Return the path to an archive with typical payment traffic and data quality issues."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Write a small edge-case archive with frequent ties, nulls, duplicates and hot keys."""
    return write_archive(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="module", params=["typical", "awkward"])
def archive(request):
    """Parametrize a test over the typical and edge-case archives."""
    return request.getfixturevalue(request.param)
