"""Deduplication, author extraction and data quality metrics for raw feed items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    when,
)

from newsloom.functions.expressions import pushdown_barrier
from newsloom.functions.text import is_empty
from newsloom.functions.times import parse_time, utc_year
from newsloom.operators.ranking import first_per_key


def deduplicate_articles(items: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``ingest_seq`` for each id. All null ids are treated as one key.

    The result is partitioned by id, and downstream per-article steps reuse that partitioning.
    """
    return first_per_key(items, ["id"], "ingest_seq")


def deduplicate_articles_with_counts(items: DataFrame) -> DataFrame:
    """Deduplicate like ``deduplicate_articles``, and add each id's input row count as ``n_received``."""
    first_row = min_by(struct(*items.drop("id").columns), "ingest_seq")
    with_counts = items.groupBy("id").agg(
        first_row.alias("first"), count("*").alias("n_received")
    )
    return with_counts.select("id", "first.*", "n_received")


def revision() -> Column:
    """Return a sort key that increases with newer revisions: ``updated_at`` (invalid first), then ``ingest_seq``."""
    return struct(parse_time("updated_at").alias("updated_ts"), "ingest_seq")


def with_publication_time(articles: DataFrame) -> DataFrame:
    """Add ``published_ts``: ``published_at`` parsed as a timestamp, or null if invalid."""
    return articles.withColumn(
        "published_ts", pushdown_barrier(parse_time("published_at"))
    )


def with_publication_year(articles: DataFrame) -> DataFrame:
    """Add ``year``: the UTC year of ``published_at``, or null if invalid."""
    return (
        with_publication_time(articles)
        .withColumn("year", utc_year("published_ts"))
        .drop("published_ts")
    )


def filter_dated_articles(articles: DataFrame) -> DataFrame:
    """Keep articles with a valid publication time, and add it as ``published_ts``."""
    return with_publication_time(articles).filter("published_ts IS NOT NULL")


def filter_authored_articles(articles: DataFrame) -> DataFrame:
    """Keep articles with at least one entry in ``authors``."""
    return articles.filter("size(authors) > 0")


def author_names() -> Column:
    """Return the non-null names in ``authors`` in their original order, or null if the array is null."""
    return array_compact("authors.name")


def bylines(articles: DataFrame) -> DataFrame:
    """Explode ``authors`` into one row per entry, with a zero-based ``author_pos`` and ``author_name``."""
    return articles.selectExpr(
        "*", "posexplode(authors.name) AS (author_pos, author_name)"
    ).drop("authors")


def quality_by_site(items: DataFrame) -> DataFrame:
    """Count, per site, raw rows, articles, data quality issues and bylines that reach the curated and fact tables.

    Each row is reduced to a few numeric metrics before the first shuffle, so no article text is shuffled.
    """
    n_authors = coalesce(array_size("authors"), lit(0))
    metrics = {
        "n_articles": lit(1),
        "n_no_authors": n_authors == 0,
        "n_no_summary": is_empty("summary"),
        "n_bad_time": parse_time("published_at").isNull(),
        "n_curated": n_authors,
        "n_in_fact": when(col("news_site").isNotNull(), array_size(author_names())),
    }
    item_metrics = items.select(
        "id",
        "ingest_seq",
        "news_site",
        *[v.cast("int").alias(k) for k, v in metrics.items()],
    )
    received = items.select("news_site", lit(1).alias("n_received"))
    combined = received.unionByName(
        deduplicate_articles(item_metrics), allowMissingColumns=True
    )
    return combined.groupBy("news_site").agg(
        *[
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ["n_received", *metrics]
        ]
    )
