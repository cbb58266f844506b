"""Top-N selection, deduplication and row numbering without shuffling a whole group to one task.

``order_by`` arguments use SQL syntax, such as 'score DESC, word'. Ascending order puts nulls first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, monotonically_increasing_id

from newsloom.functions.expressions import constant_sql
from newsloom.workspace import checkpoint, write_and_read


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    limit: int,
    rank_column: str = "rank_no",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    Spark also applies the limit before the shuffle, so each task emits at most ``limit`` rows
    per group, regardless of the group's size.
    """
    row_number = expr(
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return df.withColumn(rank_column, row_number).filter(f"{rank_column} <= {limit}")


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row. Null is treated as a regular key value."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


def first_per_unseen_key(
    df: DataFrame, seen_keys: DataFrame, order_by: str
) -> DataFrame:
    """Return the first row for each key not in ``seen_keys``, which must contain only the key columns.

    The seen keys are included in the ranking and always sort first. This takes one shuffle where an
    anti-join and a ranking would take two, and it is null-safe.
    """
    combined = df.unionByName(
        seen_keys.withColumn("_seen", lit(True)), allowMissingColumns=True
    )
    return (
        first_per_key(combined, seen_keys.columns, f"_seen DESC, {order_by}")
        .filter("_seen IS NULL")
        .drop("_seen")
    )


def with_ordered_ids(
    df: DataFrame, sort_columns: Sequence[str], id_column: str
) -> DataFrame:
    """Add unique, non-negative ids that increase with ``sort_columns``, and materialize them to keep them stable.

    The ids have gaps; use ``number_rows`` for consecutive ones.
    """
    return write_and_read(
        df.orderBy(*sort_columns).withColumn(id_column, monotonically_increasing_id())
    )


def number_rows(
    df: DataFrame,
    sort_columns: Sequence[Column | str],
    output_column: str = "row_no",
    series: str | None = None,
) -> DataFrame:
    """Number the rows 1 to N by ``sort_columns``, like an unpartitioned ``row_number`` but in parallel.

    The rows are range-partitioned and sorted, and each partition is offset by the row count of those
    before it. ``series`` names a grouping column of a few small, non-negative integers; each group is
    numbered independently.
    """
    sorted_df = (
        df.orderBy(series, *sort_columns) if series else df.orderBy(*sort_columns)
    )
    position_exprs = [
        "spark_partition_id() AS _part",
        "monotonically_increasing_id() AS _place",
    ]
    indexed_df = checkpoint(
        sorted_df.selectExpr("*", f"{series or 0} AS _series", *position_exprs)
    )
    partition_stats = sorted(
        indexed_df.groupBy("_series", "_part")
        .agg(F.min("_place"), count("*"))
        .collect()
    )

    n_series = 1 + max((row["_series"] for row in partition_stats), default=0)
    n_partitions = 1 + max((row["_part"] for row in partition_stats), default=0)
    offsets = [[0] * n_partitions for _ in range(n_series)]
    running_counts = [0] * n_series
    for index, partition_id, min_id, n_rows in partition_stats:
        offsets[index][partition_id] = running_counts[index] + 1 - min_id
        running_counts[index] += n_rows
    index = expr(
        f"_place + {constant_sql(offsets, 'array<array<bigint>>')}[_series][_part]"
    )
    return indexed_df.withColumn(output_column, index).select(
        *df.columns, output_column
    )
