"""Predefined end-to-end jobs. Each takes a session and a ``Dataset`` folder, and writes to a new workspace."""

from __future__ import annotations

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    lit,
    lpad,
    try_element_at,
    when,
)

from newsloom.dataset import Dataset
from newsloom.functions.expressions import constant
from newsloom.functions.times import month_label
from newsloom.plans.analysis import REPORT_COUNT_COLUMNS, analyse, build_history
from newsloom.plans.ingest import ingest, validate
from newsloom.plans.refresh import STAGE_BY_OUTPUT, EmptyFeedError, RefreshPipeline
from newsloom.schemas import FEED_TYPES, RECORD_WITH_ORIGIN_SCHEMA
from newsloom.sources import landing
from newsloom.sources.articles import author_names
from newsloom.sources.feed import FeedPages, filter_completed_runs
from newsloom.warehouse.dimensions import AUTHOR
from newsloom.warehouse.history import History
from newsloom.warehouse.star import create_star
from newsloom.workspace import new_workspace, save, unique_name

_TEXT_COLUMNS = ["title", "summary", "news_site", "published_at", "updated_at"]


def ingest_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the article feed's responses into a landing folder, one typed record per id, and read them back."""
    workspace = new_workspace(spark, "ingest")
    ingest(
        Dataset(spark, folder).responses,
        f"{workspace}/landing",
        f"{workspace}/lost_pages",
    )
    return landing.read_records(spark, f"{workspace}/landing").select(
        "id",
        *_TEXT_COLUMNS,
        "type",
        array_size("authors").alias("n_authors"),
        array_join(author_names(), "|").alias("author_names"),
    )


def ingest_all_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest articles, blogs and reports, deduplicated and tagged with their record type, and read them back."""
    workspace = new_workspace(spark, "ingest")
    ingest(
        Dataset(spark, folder).responses,
        f"{workspace}/landing",
        f"{workspace}/lost_pages",
        list(FEED_TYPES),
    )
    records = landing.read_records(
        spark, f"{workspace}/landing", RECORD_WITH_ORIGIN_SCHEMA
    )
    return records.select(
        "type",
        "id",
        "_origin.response_id",
        *_TEXT_COLUMNS,
        array_size("authors").alias("n_authors"),
    )


def landing_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each landed line a status, and quarantine those that would be dropped, duplicated or left without a date."""
    workspace = new_workspace(spark, "validation")
    return validate(
        Dataset(spark, folder).lines, f"{workspace}/clean", f"{workspace}/quarantine"
    )


def landing_to_history(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich landed records, write them to a year-partitioned history table, and read it back."""
    dataset = Dataset(spark, folder)
    workspace = new_workspace(spark, "analysis")
    landing.write_lines(dataset.lines, f"{workspace}/landing")
    history = History(spark, f"{workspace}/history")
    build_history(
        f"{workspace}/landing", history, dataset.dictionaries, f"{workspace}/rejects"
    )
    return history.read()


def landing_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Build the history table and star schema from a landing folder, and return the union of the four reports."""
    dataset = Dataset(spark, folder)
    workspace = new_workspace(spark, "analysis")
    landing.write_lines(dataset.lines, f"{workspace}/landing")
    reports = analyse(
        f"{workspace}/landing",
        f"{workspace}/history",
        create_star(spark),
        dataset.dictionaries,
        f"{workspace}/rejects",
    )
    periods = {
        "trend_month_of_year": lpad(col("month").cast("string"), 2, "0"),
        "trend_calendar_month": month_label("month"),
    }
    aligned_reports = [
        report_df.select(
            lit(name).alias("report"),
            "row_no",
            periods.get(name, lit(None).cast("string")).alias("period"),
            col("category" if name in periods else "news_site").alias("name"),
            col(REPORT_COUNT_COLUMNS[name]).alias("n"),
        )
        for name, report_df in reports.items()
    ]
    return reduce(DataFrame.union, aligned_reports)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline from feed responses to reports, and return row counts and totals for each output."""
    dataset = Dataset(spark, folder)
    pipeline = RefreshPipeline(
        spark,
        new_workspace(spark, "refresh"),
        unique_name("news"),
        dataset.dictionaries,
    )
    with suppress(EmptyFeedError):
        pipeline.from_responses(dataset.responses)
    return pipeline.inventory()


def refresh_restart(
    spark: SparkSession, folder: str, stop_after: str = AUTHOR.table
) -> DataFrame:
    """Stop a refresh after a given stage, resume it, and reconcile the final history with the fact table."""
    dataset = Dataset(spark, folder)
    workspace = new_workspace(spark, "refresh")
    database = unique_name("news")
    RefreshPipeline(spark, workspace, database, dataset.dictionaries).from_articles(
        dataset.articles, "first", stop_after
    )
    resumed_pipeline = RefreshPipeline(spark, workspace, database, dataset.dictionaries)
    resumed_pipeline.from_articles(dataset.articles, "first")
    return resumed_pipeline.reconcile()


def fetch_to_reports(
    spark: SparkSession, folder: str, stop_after: str = "history"
) -> DataFrame:
    """Run the pipeline from fetch to reports with one restart, and report which attempt wrote each output.

    The fetch stage replays the recorded article feed runs that completed with at most one retry.
    """
    dataset = Dataset(spark, folder)
    workspace = new_workspace(spark, "refresh")
    database = unique_name("news")

    def fetch(output_folder: str) -> None:
        save(
            filter_completed_runs(
                dataset.responses.filter("feed = 'articles'"),
                f"{workspace}/failed_runs",
            ),
            output_folder,
        )

    pipeline = RefreshPipeline(spark, workspace, database, dataset.dictionaries)
    first_attempt_stages = ["fetch", "landing", "history"]
    with suppress(EmptyFeedError):
        first_attempt_stages = pipeline.from_feed(fetch, "daily", stop_after)
        pipeline = RefreshPipeline(spark, workspace, database, dataset.dictionaries)
        pipeline.from_feed(fetch, "daily")

    pages = FeedPages.read(pipeline.fetched("daily"), fields="id bigint").pages
    fetch_counts = pages.selectExpr(
        "'fetch'", "count(DISTINCT run_id)", "coalesce(sum(n_items), 0)"
    )
    stage = coalesce(
        try_element_at(constant(STAGE_BY_OUTPUT, "map<string, string>"), "dataset"),
        "dataset",
    )
    return (
        pipeline.inventory()
        .union(fetch_counts)
        .withColumn("start_no", when(stage.isin(first_attempt_stages), 1).otherwise(2))
    )
