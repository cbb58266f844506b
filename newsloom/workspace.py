"""Helpers for outputs, intermediate results and marker files in storage shared by all executors.

Intermediate results are stored under ``spark.checkpoint.dir``, so jobs can tolerate executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Matches data files, marker files, hidden files and partition folders.
_SPARK_OUTPUT_GLOB = "{part-*,_*,.*,*=*}"
_MAX_CONCURRENT_ACTIONS = 8


class _Intermediates:
    """Tracks the tables created in the calling thread's innermost ``releasing_intermediates`` block."""

    def __init__(self):
        self.made: ContextVar[list[str]] = ContextVar("made")

    def __reduce__(self) -> tuple:
        # Classes are pickled for the workers with everything their methods reference, and a ContextVar is unpicklable.
        return _Intermediates, ()


_intermediates = _Intermediates()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder, falling back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="newsloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_name(prefix: str) -> str:
    """Generate a unique folder or database name starting with ``prefix``."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path for the outputs of one run."""
    return f"{get_shared_folder(spark)}/newsloom/{unique_name(prefix)}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` and truncate its lineage."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def check_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if ``folder`` contains anything other than Spark job output."""
    if len(_glob_statuses(spark, f"{folder}/*")) > len(
        _glob_statuses(spark, f"{folder}/{_SPARK_OUTPUT_GLOB}")
    ):
        raise FileExistsError(
            f"{folder} holds files that are not the output of a job, so it is not replaced."
        )


def save(
    frame: DataFrame,
    folder: str,
    format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: str | bool,
) -> None:
    """Write ``frame`` to a new folder, or overwrite the output of a previous job."""
    check_replaceable(frame.sparkSession, folder)
    frame.write.save(folder, format, "overwrite", list(partition_by) or None, **options)


def write_and_read(frame: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``frame`` as Parquet, by default to a new workspace, and read it back.

    Unlike a checkpoint, this gives the optimizer accurate size statistics for choosing a join strategy.
    """
    spark = frame.sparkSession
    if folder:
        save(frame, folder)
    else:
        folder = new_workspace(spark, "table")
        frame.write.parquet(folder)
        _intermediates.made.get([]).append(folder)
    return spark.read.schema(frame.schema).parquet(folder)


@contextmanager
def releasing_intermediates(spark: SparkSession) -> Iterator[None]:
    """On successful exit, delete the temporary tables that ``write_and_read`` created within the block.

    Nothing else is deleted. Write results to an explicit path, as the block's DataFrames are unusable afterwards.
    """
    token = _intermediates.made.set(temp_folders := [])
    try:
        yield
    finally:
        _intermediates.made.reset(token)
    for folder in temp_folders:
        fs, hadoop_path = _get_filesystem_and_path(spark, folder)
        fs.delete(hadoop_path, True)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` in executor memory or on disk for the duration of the block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Override a session config value for the duration of the block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(f"SELECT inline(array(cast(NULL AS struct<{schema}>))) LIMIT 0")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists, on any file system that Spark can read."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist, and return its fully qualified URI."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path).close()


def _glob_statuses(spark: SparkSession, pattern: str) -> Sequence:
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def glob_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the paths that match ``pattern`` in descending name order."""
    return (
        status.getPath().toString()
        for status in reversed(_glob_statuses(spark, pattern))
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target path must not already exist."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")
