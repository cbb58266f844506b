"""Ingest jobs: write feed responses to a JSON Lines landing folder and validate the landed data."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, when

from newsloom.schemas import FEED_TYPES
from newsloom.sources import landing
from newsloom.sources.feed import FeedPages, deduplicate_items
from newsloom.workspace import run_concurrently, save, write_and_read

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Counts of unique records landed per type, and of pages with no usable response."""

    records: dict[str, int]
    lost_pages: int


def ingest(
    responses: DataFrame,
    landing_folder: str,
    lost_pages_folder: str,
    feed_names: Sequence[str] = ("articles",),
) -> IngestReport:
    """Write the first item per feed and id to the landing folder, partitioned by record type.

    Dynamic partition overwrite replaces only the types that received items, so a feed that was empty
    or not requested keeps its existing data.
    """
    record_types = [FEED_TYPES[feed_name] for feed_name in feed_names]
    feed = FeedPages.read(responses, *feed_names, fields=None).stored()

    def write_landing() -> dict[str, int]:
        if feed.pages.filter(col("n_items") > 0).isEmpty():
            return dict.fromkeys(record_types, 0)
        observation = Observation()
        lines = landing.landing_lines(
            deduplicate_items(landing.with_ids(feed.entries()))
        )
        observed_lines = lines.observe(
            observation,
            *[count(when(col("type") == name, 1)).alias(name) for name in record_types],
        )
        save(
            observed_lines,
            landing_folder,
            "text",
            ["type"],
            partitionOverwriteMode="dynamic",
        )
        return observation.get

    record_counts, n_lost_pages = run_concurrently(
        responses.sparkSession,
        write_landing,
        lambda: feed.report_lost_pages(lost_pages_folder),
    )
    report = IngestReport(record_counts, n_lost_pages)
    log.info("Unique records landed in %s: %s", landing_folder, report.records)
    return report


def validate(lines: DataFrame, clean_folder: str, quarantine_folder: str) -> DataFrame:
    """Validate landed lines and quarantine those that would be dropped, duplicated or left without a date.

    Valid lines are written as JSON Lines, and invalid ones as Parquet with their text and status.
    Returns the status of every line.
    """
    checked_lines = landing.flag_duplicate_ids(
        write_and_read(landing.check_lines(lines))
    )
    is_valid = col("status") == "ok"
    run_concurrently(
        lines.sparkSession,
        lambda: landing.write_lines(checked_lines.filter(is_valid), clean_folder),
        lambda: save(checked_lines.filter(~is_valid), quarantine_folder),
    )
    return checked_lines.drop("line")
