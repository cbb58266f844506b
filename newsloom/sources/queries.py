"""Predefined queries on feeds, landed lines and raw items. Each takes a session and a ``Dataset`` folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, month, year

from newsloom.dataset import Dataset
from newsloom.functions.times import month_start, utc_date
from newsloom.sources import articles, landing
from newsloom.sources.feed import FeedPages, read_slice
from newsloom.sources.profile import profile_schema
from newsloom.workspace import new_workspace

_POSITION_COLUMNS = ["response_id", "feed_pos", "run_id", "feed"]
_TEXT_COLUMNS = ["title", "summary", "news_site", "published_at", "updated_at"]


def feed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the items from all feeds, skipping rate-limited and failed attempts."""
    feed = FeedPages.read(Dataset(spark, folder).responses).stored()
    feed.report_lost_pages(new_workspace(spark, "lost_pages"))
    return feed.items().select(
        *_POSITION_COLUMNS,
        "id",
        *_TEXT_COLUMNS,
        array_size("authors").alias("n_authors"),
    )


def feed_slice(
    spark: SparkSession, folder: str, offset: int = 1, limit: int = 10
) -> DataFrame:
    """Return up to ``limit`` items from ``offset`` for each run and feed, across page boundaries."""
    items = read_slice(Dataset(spark, folder).responses, offset=offset, limit=limit)
    return items.select(*_POSITION_COLUMNS, "id", "title", "published_at")


def feed_page_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page request's outcome and rate-limit wait time, so failed pages can be refetched."""
    return FeedPages.read(
        Dataset(spark, folder).responses, fields="id bigint"
    ).outcomes()


def feed_run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each extraction run with its feed's reported count: received, duplicate, new and missing items."""
    return (
        FeedPages.read(Dataset(spark, folder).responses, fields="id bigint")
        .stored()
        .audit_runs()
    )


def json_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records of a JSON Lines landing folder as the analysis job reads them, before enrichment."""
    landing_folder = new_workspace(spark, "landing")
    landing.write_lines(Dataset(spark, folder).lines, landing_folder)
    records = landing.read_records(spark, landing_folder)
    return records.select(
        "id", *_TEXT_COLUMNS, "url", "type", array_size("authors").alias("n_authors")
    )


def landing_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the nested schema of landed records to show missing fields and type drift."""
    return profile_schema(Dataset(spark, folder).lines)


def dedup_first(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ingested record and the occurrence count for each id."""
    return articles.deduplicate_articles_with_counts(
        Dataset(spark, folder).items.select("id", "ingest_seq", *_TEXT_COLUMNS)
    )


def explode_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each article's byline into one row per author entry."""
    return articles.bylines(Dataset(spark, folder).articles).select(
        "id", "author_pos", "author_name", "news_site"
    )


def publication_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return each article's publication timestamp with its UTC year, month and month start."""
    day = utc_date("published_ts")
    return articles.with_publication_time(Dataset(spark, folder).articles).select(
        "id",
        "published_ts",
        year(day).alias("year"),
        month(day).alias("month"),
        month_start("published_ts").alias("month_start"),
    )


def feed_quality_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Report data quality per site: items dropped before the fact table, missing text and invalid timestamps."""
    return articles.quality_by_site(Dataset(spark, folder).items)
