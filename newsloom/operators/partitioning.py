"""Partitioning helpers for workloads that need more parallelism than their input size suggests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from newsloom.functions.expressions import constant_sql

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def get_partition_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    return max(
        int(spark.conf.get(SHUFFLE_PARTITIONS, None) or 1),
        spark.sparkContext.defaultParallelism,
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan to one partition per core if it has fewer splits than the cluster has cores.

    A large input is returned unchanged, without a shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def repartition_for_fan_out(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition rows into ``get_partition_count`` partitions ahead of a fan-out.

    Without an explicit count, adaptive query execution would coalesce the partitions, since they are still small.
    """
    return df.repartition(get_partition_count(df.sparkSession), *keys)


def range_bucket(df: DataFrame, column: str, n_buckets: int) -> Column:
    """Return a bucket index from 0 to ``n_buckets - 1`` that is non-decreasing in the integer ``column``.

    The buckets hold roughly equal shares of ``df``. Their bounds are computed eagerly, so the expression
    is deterministic across tasks and retries.
    """
    if n_buckets < 2:
        return lit(0)
    quantiles = ", ".join(f"{i} / {n_buckets}" for i in range(1, n_buckets))
    bounds = (
        df.selectExpr(f"percentile_approx({column}, array({quantiles}))").first()[0]
        or []
    )
    return expr(
        f"size(filter({constant_sql(bounds, 'array<bigint>')}, bound -> bound < {column}))"
    )
