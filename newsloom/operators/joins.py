"""Null-safe joins, skew joins, size-checked broadcasts and group totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from newsloom.workspace import write_and_read

BROADCAST_LIMIT_BYTES = 64 * 2**20
_ROW_OVERHEAD_BYTES = 64


class LookupTable:
    """A lookup table of string columns whose size is estimated once to choose a join strategy.

    Tables up to ``limit`` bytes are broadcast. Larger ones use a sort-merge join, where adaptive query
    execution splits skewed partitions. Size estimation stops scanning at the limit.
    """

    def __init__(self, rows: DataFrame, limit: int = BROADCAST_LIMIT_BYTES):
        size_expr = (
            f"coalesce(sum(octet_length(concat_ws('', *)) + {_ROW_OVERHEAD_BYTES}), 0)"
        )
        ((size_bytes,),) = (
            rows.coalesce(1)
            .limit(limit // _ROW_OVERHEAD_BYTES + 1)
            .selectExpr(size_expr)
            .collect()
        )
        self.is_small = size_bytes <= limit
        # Coalesce a small table to one partition so it can be deduplicated without a shuffle.
        self.rows = rows.coalesce(1) if self.is_small else rows

    def join_side(self, derived: DataFrame) -> DataFrame:
        """Apply the chosen join hint to a DataFrame with at most one small row per lookup table row."""
        return derived.hint("broadcast" if self.is_small else "merge")


def join_with_nulls(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join. Supports inner, left, left semi and left anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_skewed(
    rows: DataFrame, lookup: DataFrame, key: str, count_col: str, n_keys: int = 10_000
) -> DataFrame:
    """Inner-join ``rows`` to ``lookup``, which has one small row per ``key`` with its row count in ``count_col``.

    Hot keys each account for over 1/``n_keys`` of the rows, so there are at most ``n_keys`` of them. They are
    broadcast to avoid shuffling their rows. Both inputs are read several times and should be materialized.
    The ``count_col`` column is dropped from the result.
    """
    hot_keys = lookup.filter(
        col(count_col) > lookup.select(F.sum(count_col) / n_keys).scalar()
    ).hint("broadcast")
    non_skewed = rows.join(hot_keys, key, "left_anti").join(lookup, key)
    return rows.join(hot_keys, key).union(non_skewed).drop(count_col)


def with_group_totals(frame: DataFrame, value_col: str, **keys: str) -> DataFrame:
    """For each ``name=key``, add a column ``name`` with the sum of ``value_col`` over rows with the same key.

    A window would shuffle each group to one task. Instead, all totals are combined map-side in one pass
    and materialized, so the joins can broadcast them if small or split skewed partitions otherwise.
    ``frame`` is read twice. All key columns must have the same type. A null key gets a null total.
    """
    stack_args = ", ".join(f"{index}, {key}" for index, key in enumerate(keys.values()))
    unpivoted = frame.selectExpr(
        f"stack({len(keys)}, {stack_args}) AS (key_no, key)", f"{value_col} AS amount"
    )
    totals = write_and_read(
        unpivoted.groupBy("key_no", "key").agg(expr("sum(amount) AS total"))
    )
    result = frame
    for index, (name, key) in enumerate(keys.items()):
        key_totals = totals.filter(f"key_no = {index}").selectExpr(
            f"key AS {key}", f"total AS {name}"
        )
        result = result.join(key_totals, key, "left")
    return result.selectExpr(*frame.columns, *keys)
