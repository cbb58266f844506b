"""The analysis job: build the history table, star schema and four reports from a landing folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from newsloom.analytics import sites, trends
from newsloom.enrichment.curate import Enricher, curate
from newsloom.sources import landing
from newsloom.warehouse.dimensions import CATEGORY, SITE
from newsloom.warehouse.history import History
from newsloom.warehouse.star import Star
from newsloom.warehouse.views import CURATED_VIEW
from newsloom.workspace import run_concurrently, write_and_read

log = logging.getLogger(__name__)

# Maps each report to its column that counts curated rows.
REPORT_COUNT_COLUMNS = {
    "trend_month_of_year": "count",
    "trend_calendar_month": "trend_count",
    "active_sources": "count",
    "influential_sources": "count_sources",
}


def build_history(
    landing_folder: str,
    history: History,
    enricher: Enricher,
    rejects_folder: str | None = None,
) -> int:
    """Overwrite the history table with the curated rows of a landing folder.

    If ``rejects_folder`` is given, lines that are not JSON objects are quarantined there and their
    count is returned. Otherwise 0 is returned.
    """
    lines = landing.read_lines(history.spark, landing_folder)
    if not rejects_folder:
        history.replace(
            curate(
                landing.records(landing.decode_lines(lines)), enricher, key="line_id"
            )
        )
        return 0
    with landing.records_and_rejects(lines) as (records, rejects):
        _, n_rejected = run_concurrently(
            history.spark,
            lambda: history.replace(curate(records, enricher, key="line_id")),
            lambda: write_and_read(rejects, rejects_folder).count(),
        )
    if n_rejected:
        log.warning(
            "%d landed lines are no JSON object; they are kept in %s",
            n_rejected,
            rejects_folder,
        )
    return n_rejected


def reports(history_df: DataFrame, star: Star) -> dict[str, DataFrame]:
    """Build the two topic trend reports and the two source rankings from history rows, each sorted."""
    report_dfs = run_concurrently(
        star.spark,
        lambda: trends.by_month_of_year(history_df),
        lambda: trends.by_calendar_month(history_df, star.table(CATEGORY.table)),
        lambda: sites.most_active(history_df),
        lambda: sites.most_influential(history_df, star.table(SITE.table)),
    )
    return dict(zip(REPORT_COUNT_COLUMNS, report_dfs))


def analyse(
    landing_folder: str,
    history_folder: str,
    star: Star,
    enricher: Enricher,
    rejects_folder: str | None = None,
    view_name: str = CURATED_VIEW,
) -> dict[str, DataFrame]:
    """Rebuild the history table and star schema from a landing folder, and return the four reports by name.

    Summaries are enriched once, when the history table is written. Downstream steps read only the
    columns they need from it, and SQL queries can do the same through the temp view ``view_name``.
    """
    history = History(star.spark, history_folder)
    build_history(landing_folder, history, enricher, rejects_folder)
    history_df = history.read()
    history_df.createOrReplaceTempView(view_name)
    star.refresh(history_df)
    return reports(history_df, star)
