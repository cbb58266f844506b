"""The author, site and category dimensions.

All three are processed in a single DataFrame of *members* with columns (``dimension_no``,
``member_id``, ``member_name``), where ``dimension_no`` is the index into ``DIMENSIONS``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from newsloom.functions.expressions import constant
from newsloom.operators.ranking import number_rows


@dataclass(frozen=True)
class Dimension:
    """A dimension's index, name and source column in the curated data."""

    number: int
    name: str
    column: str

    @property
    def key(self) -> str:
        """The name of the surrogate key column."""
        return f"{self.name}_id"

    @property
    def table(self) -> str:
        """The name of the dimension table."""
        return f"dim_{self.name}"

    def rows(self, members: DataFrame) -> DataFrame:
        """Filter ``members`` to this dimension and convert them to its table schema."""
        filtered = members.filter(f"dimension_no = {self.number}")
        return filtered.selectExpr(
            f"member_id AS {self.key}", f"member_name AS {self.column}"
        )

    def members(self, df: DataFrame) -> DataFrame:
        """Convert rows of this dimension's table to the shared member schema."""
        return df.selectExpr(
            f"{self.number} AS dimension_no",
            f"{self.key} AS member_id",
            f"{self.column} AS member_name",
        )


AUTHOR = Dimension(0, "author", "author_name")
SITE = Dimension(1, "site", "news_site")
CATEGORY = Dimension(2, "category", "category")
DIMENSIONS = (AUTHOR, SITE, CATEGORY)
KEY_COLUMNS = [dimension.key for dimension in DIMENSIONS]
NAME_COLUMNS = [dimension.column for dimension in DIMENSIONS]
MEMBER_NATURAL_KEY = ["dimension_no", "member_name"]


def dimension_name() -> Column:
    """Return an expression that maps ``dimension_no`` to the dimension name."""
    return constant([dimension.name for dimension in DIMENSIONS], "array<string>")[
        col("dimension_no")
    ]


def union_dimensions(tables: Sequence[DataFrame]) -> DataFrame:
    """Union the author, site and category tables, given in that order, into one members DataFrame."""
    member_dfs = [
        dimension.members(df) for dimension, df in zip(DIMENSIONS, tables, strict=True)
    ]
    return reduce(DataFrame.union, member_dfs)


def distinct_names(
    df: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Return each dimension's distinct names in ``df``, including null, as members without ids."""
    stack_args = ", ".join(
        f"{dimension.number}, {dimension.column}" for dimension in dimensions
    )
    return df.selectExpr(
        f"stack({len(dimensions)}, {stack_args}) AS (dimension_no, member_name)"
    ).distinct()


def assign_surrogate_keys(names: DataFrame) -> DataFrame:
    """Assign consecutive ids from 1 within each dimension, ordering names by code point with null first."""
    return number_rows(names, ["member_name"], "member_id", series="dimension_no")


def max_member_id(members: DataFrame) -> Column:
    """Return an expression that maps ``dimension_no`` to its maximum id in ``members``, or 0 if it has none."""
    max_id_by_dimension = dict(
        members.groupBy("dimension_no").agg(F.max("member_id")).collect()
    )
    max_ids = [
        max_id_by_dimension.get(dimension.number) or 0 for dimension in DIMENSIONS
    ]
    return constant(max_ids, "array<bigint>")[col("dimension_no")]


def build_new_members(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Build members for the non-null names in ``df`` that have no id yet, continuing from the maximum existing id."""
    keyed_members = existing.filter("member_id IS NOT NULL")
    new_names = (
        distinct_names(df)
        .filter("member_name IS NOT NULL")
        .join(keyed_members, MEMBER_NATURAL_KEY, "left_anti")
    )
    return assign_surrogate_keys(new_names).withColumn(
        "member_id", col("member_id") + max_member_id(keyed_members)
    )


def upsert_members(existing: DataFrame, df: DataFrame) -> DataFrame:
    """Return the distinct existing members that have an id, plus new members from ``df`` flagged ``is_new``.

    Surrogate keys never change, so existing facts stay valid.
    """
    retained = (
        existing.filter("member_id IS NOT NULL")
        .distinct()
        .withColumn("is_new", lit(False))
    )
    return retained.unionByName(
        build_new_members(df, existing).withColumn("is_new", lit(True))
    )


def deduplicate_members(members: DataFrame) -> DataFrame:
    """Deduplicate members by natural key, keeping the lowest id and dropping members without one."""
    return (
        members.filter("member_id IS NOT NULL")
        .groupBy(*MEMBER_NATURAL_KEY)
        .agg(F.min("member_id").alias("member_id"))
    )


def key_map(old_members: DataFrame, new_members: DataFrame) -> DataFrame:
    """Map each ``old_id`` that identifies exactly one name to its ``new_id``. Null counts as a name."""
    name = struct("member_name")
    by_old_id = old_members.filter("member_id IS NOT NULL").groupBy(
        "dimension_no", col("member_id").alias("old_id")
    )
    unambiguous = by_old_id.agg(
        F.min(name).alias("name"), F.max(name).alias("last")
    ).filter(col("name") == col("last"))
    new_ids = new_members.select(
        "dimension_no", name.alias("name"), col("member_id").alias("new_id")
    )
    return unambiguous.join(new_ids, ["dimension_no", "name"]).select(
        "dimension_no", "old_id", "new_id"
    )
