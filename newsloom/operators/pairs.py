"""Co-occurrence counts for values that appear in the same row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from newsloom.operators.partitioning import repartition_for_fan_out

TILE_SIZE = 128


def count_co_occurrences(
    df: DataFrame, array_column: str, weight: str = "1", tile_size: int = TILE_SIZE
) -> DataFrame:
    """For each pair of values ``a < b``, sum ``weight`` over the rows whose ``array_column`` contains both.

    Pairs are generated within each row, without a self-join. Identical arrays are aggregated
    first, so duplicates are expanded only once. Long arrays are split into tiles that are
    distributed across tasks, so no single task has to explode a large row.
    """
    grouped_arrays = df.filter(f"size({array_column}) > 1").groupBy(
        expr(f"sort_array(array_distinct({array_column})) AS items")
    )
    tiles = (
        grouped_arrays.agg(expr(f"sum({weight}) AS weight"))
        .selectExpr("*", f"explode(sequence(1, size(items), {tile_size})) AS i")
        .selectExpr("*", f"explode(sequence(i, size(items), {tile_size})) AS j")
        .selectExpr(
            "weight",
            f"slice(items, i, {tile_size}) AS firsts",
            f"slice(items, j, {tile_size}) AS seconds",
        )
    )
    pairs = (
        repartition_for_fan_out(tiles, "firsts", "seconds")
        .selectExpr("weight", "explode(firsts) AS a", "seconds")
        .selectExpr("weight", "a", "explode(seconds) AS b")
    )
    return pairs.filter("a < b").groupBy("a", "b").agg(expr("sum(weight) AS weight"))


def to_bidirectional_edges(pairs: DataFrame) -> DataFrame:
    """Turn each pair (``a``, ``b``) into two edges (``source``, ``target``)."""
    return pairs.selectExpr("stack(2, a, b, b, a) AS (source, target)", "*").drop(
        "a", "b"
    )
