"""DataFrame helpers for processing Arrow batches with NumPy and materializing the results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.llm.arrays import flatten, iter_chunks, run_offsets
from newsloom.operators.partitioning import get_partition_count
from newsloom.workspace import setting, write_and_read

_TEXT_BYTES_PER_BATCH = 2 * 2**20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class WorkerSingleton:
    """An object built lazily from broadcast ``parts``, once per Python worker, and reused across tasks.

    The caller must ensure that ``parts`` is small enough to broadcast. The object is released when the
    worker moves on to another job.
    """

    def __init__(self, spark: SparkSession, factory: Callable, *parts: Any):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"parts": parts})

    def get(self) -> Any:
        """Return this worker's instance, building it on first access."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["parts"])
        return cache["built"]


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def row_key() -> Column:
    """Build a non-null row key from ``doc_id`` and a hash of ``text``, which distinguishes rows sharing an id."""
    return concat_ws(":", col("doc_id"), xxhash64("text", isnull("text")))


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def apply_arrow_udf(
    func: Callable[..., Sequence], schema: str, *inputs: Column
) -> Column:
    """Apply ``func`` to ``inputs`` as Arrow arrays and return its output columns as a struct matching ``schema``.

    The first input must be a string or binary column. ``func`` receives about 2 MB of it per call.
    """
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for chunk in iter_chunks(flatten(columns[0])[1], _TEXT_BYTES_PER_BATCH):
                yield _to_record_batch(
                    func(*(column[chunk] for column in columns)), arrow_schema
                ).to_struct_array()

    input_struct = struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    return arrow_udf(apply_in_chunks, return_type)(input_struct)


def annotate(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col``, evaluated once per row, replacing any columns with the same names."""
    fields = inline(array(struct_col))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(named(name) for name in df.columns if name.lower() not in field_names), fields
    )


def annotate_texts(
    documents: DataFrame, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add the ``schema`` columns computed from ``text``. Nulls are treated as empty and invalid UTF-8 as U+FFFD."""
    return annotate(
        documents,
        apply_arrow_udf(func, schema, coalesce(make_valid_utf8("text"), lit(""))),
    )


def filter_by_annotations(
    df: DataFrame, input_cols: Sequence[str], annotator: Callable, condition: Column
) -> DataFrame:
    """Run ``annotator`` on ``input_cols`` and return the original rows that satisfy ``condition``."""
    aliases = {
        name: f"carried_{i}"
        for i, name in enumerate(df.columns)
        if name.lower() not in input_cols
    }
    aliased_df = df.toDF(*(aliases.get(name, name) for name in df.columns))
    return (
        annotator(aliased_df)
        .where(condition)
        .select(*aliased_df.columns)
        .toDF(*df.columns)
    )


def bucket_count(spark: SparkSession, total_size: int | None, bucket_size: int) -> int:
    """Return a bucket count that fits ``total_size`` at ``bucket_size`` each and divides evenly across partitions."""
    n_partitions = get_partition_count(spark)
    return n_partitions * ((total_size or 0) // (n_partitions * bucket_size) + 1)


def map_buckets(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
    *sort_cols: str,
) -> DataFrame:
    """Stream each ``bucket``, sorted by ``sort_cols``, through ``func``, which yields columns matching ``schema``.

    Bucket ids are non-negative integers, assigned to partitions round-robin. Spark's sort can spill to
    disk, so a task only holds in memory what ``func`` retains from one bucket.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        runs = (
            batch[a:b]
            for batch in batches
            for a, b in pairwise(run_offsets(batch["bucket"].to_numpy()))
        )
        for _, bucket_batches in groupby(runs, lambda run: run["bucket"][0].as_py()):
            yield from (
                _to_record_batch(columns, arrow_schema)
                for columns in func(bucket_batches)
            )

    n_partitions = get_partition_count(df.sparkSession)
    partitioned_df = df.repartitionById(
        n_partitions, (col("bucket") % n_partitions).cast("int")
    )
    return partitioned_df.sortWithinPartitions("bucket", *sort_cols).mapInArrow(
        process_partition, schema
    )


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and have Spark clean up its shuffle files before the next step."""
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return write_and_read(df)
