"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from meterhouse.session import open_session
from meterhouse.sources.warehouse import Warehouse
from tests import awkward
from tests.building import write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with a half-hour UTC offset and DST to catch results that depend on the time zone."""
    spark_conf = {
        "spark.driver.memory": "6g",
        # Test time is dominated by planning tiny queries, so the optimising JIT compiler isn't worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = open_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the sample datasets of each size."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory):
    """Create a source directory containing the edge-case dataset."""
    return write_source(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture
def warehouse(spark, tmp_path):
    """Create an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))
