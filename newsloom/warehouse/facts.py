"""The news fact table: byline counts per author, site and category.

Curated rows are pre-aggregated by name before the surrogate key lookup, so a frequent author or
site contributes one row per group to the join rather than one per article.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, expr, some, struct, when

from newsloom.functions.expressions import quoted
from newsloom.operators.joins import join_with_nulls, with_group_totals
from newsloom.operators.ranking import top_per_group
from newsloom.warehouse.dimensions import DIMENSIONS, KEY_COLUMNS, NAME_COLUMNS

MEASURES = ["author_count", "category_count", "site_count"]


def count_by_dimensions(curated: DataFrame) -> DataFrame:
    """Count curated rows per author, site and category name, as ``author_count``."""
    return curated.groupBy(*NAME_COLUMNS).agg(count("*").alias("author_count"))


def filter_attributed(counts: DataFrame) -> DataFrame:
    """Keep the rows eligible for the fact table: those with a non-null author and site."""
    return counts.filter(col("author_name").isNotNull() & col("news_site").isNotNull())


def has_all_keys(prefix: str = "") -> Column:
    """Return a predicate that is true when all of a fact row's keys are non-null."""
    return expr(" AND ".join(f"{prefix}{key} IS NOT NULL" for key in KEY_COLUMNS))


def resolve_keys(
    counts: DataFrame, members: DataFrame, match_nulls: bool = False
) -> DataFrame:
    """Replace names with their surrogate keys, dropping rows that have no match in ``members``."""
    for dimension in DIMENSIONS:
        dim_df = dimension.rows(members)
        join_keys = [dimension.column]
        counts = (
            join_with_nulls(counts, dim_df, join_keys)
            if match_nulls
            else counts.join(dim_df, join_keys)
        )
    return counts.select(*KEY_COLUMNS, "author_count")


def sum_by_keys(facts: DataFrame) -> DataFrame:
    """Sum ``author_count`` per key combination, for dimensions in which several names can share an id."""
    return facts.groupBy(*KEY_COLUMNS).agg(F.sum("author_count").alias("author_count"))


def with_row_counts(facts: DataFrame) -> DataFrame:
    """Add ``category_count`` and ``site_count``: the number of fact rows (not articles) per category and per site."""
    return with_group_totals(
        facts, "1", category_count="category_id", site_count="site_id"
    )


def with_news_totals(facts: DataFrame) -> DataFrame:
    """Rename ``author_count`` to ``news_count`` and add its totals per author, per site and per category."""
    total_columns = {
        f"{dimension.name}_total": dimension.key for dimension in DIMENSIONS
    }
    return with_group_totals(
        facts.withColumnRenamed("author_count", "news_count"),
        "news_count",
        **total_columns,
    )


def merge(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Sum existing and incoming facts per key combination; ``change`` is 'inserted', 'updated' or 'kept'."""
    existing_rows = existing.selectExpr(
        *KEY_COLUMNS, "coalesce(author_count, 0) AS author_count", "false AS is_new"
    )
    combined = existing_rows.union(
        incoming.selectExpr(*KEY_COLUMNS, "author_count", "true")
    )
    change_type = (
        when(every("is_new"), "inserted")
        .when(some("is_new"), "updated")
        .otherwise("kept")
    )
    return combined.groupBy(*KEY_COLUMNS).agg(
        F.sum("author_count").alias("author_count"), change_type.alias("change")
    )


def with_new_keys(facts: DataFrame, key_map: DataFrame) -> DataFrame:
    """Add ``new_keys``: a struct of the three keys remapped through ``key_map``, or null if any is unmapped."""
    mapped = facts
    for dimension in DIMENSIONS:
        dim_key_map = key_map.filter(f"dimension_no = {dimension.number}")
        key_lookup = dim_key_map.selectExpr(
            f"old_id AS {dimension.key}", f"new_id AS new_{dimension.key}"
        )
        mapped = mapped.join(key_lookup, dimension.key, "left")
    new_keys = when(
        has_all_keys("new_"),
        struct(*[col(f"new_{key}").alias(key) for key in KEY_COLUMNS]),
    )
    return mapped.select(*facts.columns, new_keys.alias("new_keys"))


def key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find null or duplicate primary keys and orphaned foreign keys.

    ``tables`` holds the author, site, category and fact tables by name, in that order. Both sides
    are pre-aggregated by key, so no individual fact row is shuffled or joined.
    """
    *dimension_tables, (fact_table, facts) = tables.items()
    key_dfs = []
    for dimension, (table_name, dim_df) in zip(
        DIMENSIONS, dimension_tables, strict=True
    ):
        key_exprs = [
            f"{quoted(table_name)} AS owner",
            f"'{dimension.key}' AS column_name",
            f"bigint({dimension.key}) AS key_value",
        ]
        key_dfs += [
            dim_df.selectExpr(*key_exprs, "true AS defines"),
            facts.selectExpr(*key_exprs, "false"),
        ]
    by_key = reduce(DataFrame.union, key_dfs).groupBy(
        "owner", "column_name", "key_value"
    )
    key_counts = by_key.agg(
        expr("count_if(defines) AS defined"), expr("count_if(NOT defines) AS referred")
    )
    violation_expr = """CASE
        WHEN key_value IS NULL THEN if(defined > 0, 'null_key', NULL)
        WHEN defined > 1 THEN 'repeated_key'
        WHEN defined = 0 THEN 'orphan'
    END"""
    return key_counts.selectExpr(
        f"if(defined > 0, owner, {quoted(fact_table)}) AS table_name",
        "column_name",
        f"{violation_expr} AS violation",
        "key_value",
        "if(defined > 0, defined, referred) AS n_rows",
    ).filter("violation IS NOT NULL")


def cube(named_facts: DataFrame) -> DataFrame:
    """Compute totals and distinct author and site counts for every grouping set; null means 'all'.

    Distinct counts are derived by counting the cube's own rows at the next finer grain. The cube
    already expands its input eightfold, and two distinct aggregates would triple that again.
    """
    measures = ["news_count", "n_authors", "n_sites"]
    totals = named_facts.cube(*NAME_COLUMNS).agg(
        F.sum("author_count").alias("news_count")
    )
    # Each cube row contributes its own measures, one author to 'all authors', and one site to 'all sites'.
    contributions = totals.selectExpr(f"""stack(3,
            author_name, news_site, category, news_count, nvl2(author_name, 1, 0), nvl2(news_site, 1, 0),
            NULL, news_site, category, 0L, nvl2(author_name, 1, 0), 0,
            author_name, NULL, category, 0L, 0, nvl2(news_site, 1, 0)
        ) AS ({", ".join(NAME_COLUMNS + measures)})""")
    empty_grand_total = totals.sparkSession.sql("VALUES (NULL, NULL, NULL, 0, 0, 0)")
    return (
        contributions.union(empty_grand_total)
        .groupBy(*NAME_COLUMNS)
        .agg(*[F.sum(name).alias(name) for name in measures])
    )


def top_authors(named_facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each category's top authors by news count, with their share of its total. Scans the facts twice."""
    per_author = named_facts.groupBy("category", "author_name").agg(
        F.sum("author_count").alias("news_count"), count("*").alias("n_sites")
    )
    totals = named_facts.groupBy("category").agg(F.sum("author_count").alias("total"))
    ranked = top_per_group(
        per_author, ["category"], "news_count DESC, author_name", top_n
    ).join(totals, "category")
    share = (col("news_count") / col("total")).alias("share")
    return ranked.select(
        "category", "rank_no", "author_name", "news_count", "n_sites", share
    )
