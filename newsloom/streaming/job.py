"""Base classes and helpers for streaming jobs: startup, checkpoint recovery, deduplication and replay."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, min_by, some, struct
from pyspark.sql.streaming import StreamingQuery

from newsloom.operators.partitioning import (
    SHUFFLE_PARTITIONS,
    range_bucket,
    get_partition_count,
)
from newsloom.workspace import (
    cached,
    exists,
    move,
    new_workspace,
    releasing_intermediates,
    setting,
)

_AQE_SETTING = "spark.sql.adaptive.enabled"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and outputs under one folder.

    ``process`` writes to batch-specific paths and reads only the output of earlier batches,
    so it is idempotent when Spark retries a batch after a failure.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, whose state is stored in the checkpoint."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored outputs with one micro-batch from ``prepare``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current stored output."""

    def start(self, stream: DataFrame, **trigger: bool | str) -> StreamingQuery:
        """Start or resume the job. Without a ``trigger``, process all available data and stop.

        State can outgrow the heap, so RocksDB is used unless the session configures a state store provider.
        """
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._process_adaptively)
        )
        writer = writer.trigger(**(trigger or {"availableNow": True}))
        # The number of state partitions is fixed on the first start, and they are never coalesced.
        n_partitions = get_partition_count(self.spark)
        provider = self.spark.conf.get(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
        with setting(self.spark, SHUFFLE_PARTITIONS, n_partitions), setting(
            self.spark, _STATE_STORE_SETTING, provider
        ):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def _process_adaptively(self, batch: DataFrame, batch_id: int) -> None:
        # Stateful streams disable AQE in their cloned session. The batch processing is stateless
        # and needs AQE to split skewed joins and size its output files.
        aqe_enabled = self.spark.conf.get(_AQE_SETTING)
        with setting(
            batch.sparkSession, _AQE_SETTING, aqe_enabled
        ), releasing_intermediates(self.spark):
            self.process(batch, batch_id)


class NewArticlesJob(StreamJob):
    """Base class for jobs that process only the first record per id, from raw items streamed in arrival order.

    The state store holds only the ids seen and never expires them, since duplicates can arrive years later.
    ``dropDuplicates`` would keep an arbitrary row per id, so it is used only to detect new ids;
    the earliest row for each is then selected within the batch.
    """

    columns: tuple[str, ...] = ("*",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        new_ids = stream.select("id").dropDuplicates().withColumn("_new", lit(True))
        return stream.select(*self.columns).unionByName(
            new_ids, allowMissingColumns=True
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        first_record = min_by(struct(*batch.drop("id", "_new").columns), "ingest_seq")
        per_id = batch.groupBy("id").agg(
            first_record.alias("first"), some("_new").alias("_new")
        )
        with cached(per_id.filter("_new").select("id", "first.*")) as articles:
            # count() evaluates the full batch exactly once, which commits the streaming state.
            if articles.count():
                self.process_articles(articles, batch_id)

    @abstractmethod
    def process_articles(self, articles: DataFrame, batch_id: int) -> None:
        """Update the stored outputs with the articles first seen in this batch."""


def replay(
    table: DataFrame, order_by: str, job: StreamJob, n_batches: int = 3
) -> DataFrame:
    """Backfill a new job from a stored table, in batches sorted ascending by the integer-valued ``order_by``.

    Like a scheduled job, it stops after each batch and resumes from its checkpoint. Returns the
    job's final output.
    """
    spark = table.sparkSession
    folder = new_workspace(spark, "replay")
    batched = table.withColumn("_batch", range_bucket(table, order_by, n_batches))
    batched.write.partitionBy("_batch").parquet(f"{folder}/waiting")
    for batch_index in range(n_batches):
        if exists(spark, batch_folder := f"{folder}/waiting/_batch={batch_index}"):
            move(spark, batch_folder, f"{folder}/inbox/{batch_index}")
            stream = spark.readStream.schema(table.schema).parquet(
                f"{folder}/inbox", recursiveFileLookup=True
            )
            job.start(stream).awaitTermination()
    return job.read()
