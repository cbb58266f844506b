"""Shared fixtures: a local SparkSession and the sample tables with edge-case rows appended."""

import os
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from newsloom.schemas import TABLE_SCHEMAS
from tests import awkward_rows, small_feed


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset with DST to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = (
        SparkSession.builder.master("local[4]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folder(data_root, tmp_path_factory):
    target_dir = tmp_path_factory.mktemp("tables")
    awkward_rows.copy_with_edge_cases(data_root / "sf0.01", target_dir)
    return str(target_dir)


@pytest.fixture(scope="session")
def database(folder):
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
            )
        yield connection


@pytest.fixture(scope="session")
def dictionaries(spark):
    return small_feed.dictionaries(spark)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles span multiple partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
