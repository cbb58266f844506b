"""Helpers for building small DataFrames and comparing results."""

import re
from collections import Counter
from contextlib import suppress
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors.exceptions.captured import CapturedException
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.definitions import build_sql

TOKEN_PATTERN = re.compile(r"[^\W_]+|[^\t-\r ]")


def frame(spark, schema, rows):
    """Create a DataFrame from tuples, or from dicts that may omit columns. Timestamps are UTC."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _plain(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def records(result):
    """Collect a DataFrame or Arrow table as dicts, converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _plain(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def rows(result):
    """Collect the rows as tuples, preserving their order."""
    return [tuple(record.values()) for record in records(result)]


def as_multiset(result):
    """Return the rows as a Counter for order-insensitive comparison."""
    return Counter(result if isinstance(result, list) else rows(result))


def run_library_sql(database, name):
    """Run one of the library's SQL statements and return the result as an Arrow table."""
    return database.sql(build_sql(name)).to_arrow_table()


def drop_shuffle_output(spark):
    """Simulate executor loss by unregistering each shuffle's first map output. Return the affected shuffle count."""
    spark_env = spark._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    shuffle_ids = [
        int(key) for key in tracker.shuffleStatuses().keys().mkString(" ").split()
    ]
    n_affected = 0
    for shuffle_id in shuffle_ids:
        # Spark may clean up shuffles from earlier tests at any time.
        with suppress(Py4JJavaError, CapturedException):
            tracker.unregisterMapOutput(shuffle_id, 0, shuffle_server_id)
            n_affected += tracker.findMissingPartitions(shuffle_id).get().contains(0)
    return n_affected


def measure_shuffle_bytes(spark, action):
    """Run ``action`` and return its shuffle write size in bytes."""
    sc = spark._jsc.sc()

    def get_total_shuffle_bytes():
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def data_files(directory):
    """Map each part file under ``directory`` to its modification time."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}
