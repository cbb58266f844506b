"""Streaming job entry points. Each backfills from a ``Dataset`` folder into a new workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.dataset import Dataset
from newsloom.schemas import ANNOTATION_COLUMNS
from newsloom.streaming.coverage import (
    CompanyMentions,
    CoverageWaves,
    SourceActivity,
    TopicTrend,
)
from newsloom.streaming.ingest import LandItems, RetryRecovery
from newsloom.streaming.job import replay
from newsloom.streaming.warehouse import CurateHistory, LatestArticles, StarUpsert
from newsloom.workspace import new_workspace


def stream_ingest_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest feed items as responses arrive, deduplicating by feed and id across restarts."""
    job = LandItems(spark, new_workspace(spark, "land_items"))
    landed = replay(Dataset(spark, folder).table("feed_pages"), "response_id", job)
    return landed.select(
        "feed", "id", "response_id", "title", "summary", "news_site", "published_at"
    )


def stream_retry_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Match each rate-limited request with its successful retry, retaining unmatched requests."""
    job = RetryRecovery(spark, new_workspace(spark, "retry_recovery"))
    return replay(
        Dataset(spark, folder).table("feed_pages").drop("body"),
        "unix_micros(fetched_at)",
        job,
    )


def stream_curate_history(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich incoming landing lines and append the curated rows to the year-partitioned history table."""
    dataset = Dataset(spark, folder)
    job = CurateHistory(
        spark, new_workspace(spark, "curate_history"), dataset.dictionaries
    )
    history = replay(dataset.table("landing_lines"), "line_id", job)
    return history.select(
        "line_id", "author_pos", "id", "author_name", *ANNOTATION_COLUMNS, "year"
    )


def stream_latest_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a table of each article's latest revision, handling out-of-order arrivals."""
    job = LatestArticles(spark, new_workspace(spark, "latest_articles"))
    return replay(Dataset(spark, folder).items, "ingest_seq", job)


def stream_star_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the dimension and fact tables from landing lines, keeping surrogate keys stable."""
    dataset = Dataset(spark, folder)
    job = StarUpsert(spark, new_workspace(spark, "star_upsert"), dataset.lexicon)
    return replay(dataset.table("landing_lines"), "line_id", job)


def stream_topic_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the monthly topic trend from a stream of raw items."""
    dataset = Dataset(spark, folder)
    job = TopicTrend(spark, new_workspace(spark, "topic_trend"), dataset.lexicon)
    return replay(dataset.items.select(*job.columns), "ingest_seq", job)


def stream_source_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count articles per source and day, diverting those that arrive more than a week late."""
    job = SourceActivity(spark, new_workspace(spark, "source_activity"))
    return replay(Dataset(spark, folder).items, "ingest_seq", job)


def stream_company_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Track company mentions over a seven-day sliding window."""
    dataset = Dataset(spark, folder)
    job = CompanyMentions(
        spark, new_workspace(spark, "company_mentions"), dataset.gazetteer
    )
    return replay(dataset.items.select(*job.columns), "ingest_seq", job)


def stream_coverage_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each company's coverage into waves, using a one-day inactivity gap."""
    dataset = Dataset(spark, folder)
    job = CoverageWaves(
        spark, new_workspace(spark, "coverage_waves"), dataset.gazetteer
    )
    return replay(dataset.items.select(*job.columns), "ingest_seq", job)
