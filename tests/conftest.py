import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_rows import EDGE_CASE_ROWS
from tests.support import create_duckdb_views, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A plain SparkSession in a DST time zone: jobs must not depend on session config or time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def given_tables():
    """The directory containing the input tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(given_tables, tmp_path_factory):
    """A directory of the tables at scale factor 0.01, each with an extra file of edge-case rows."""
    return write_tables(
        tmp_path_factory.mktemp("tables"), EDGE_CASE_ROWS, given_tables / "sf0.01"
    )


@pytest.fixture(scope="session")
def duck(data_dir):
    """A DuckDB connection with views over the tables in `data_dir`."""
    return create_duckdb_views(data_dir)
