"""Read a paginated feed from its recorded HTTP responses."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, min_by, some, when

from newsloom.functions.expressions import pushdown_barrier
from newsloom.functions.json_text import parse_object
from newsloom.operators.ranking import first_per_key
from newsloom.schemas import ITEM_SCHEMA
from newsloom.workspace import write_and_read

log = logging.getLogger(__name__)

PAGE_KEY = ["run_id", "feed", "page_offset"]
STATUS_OK = 200
STATUS_RATE_LIMITED = 429
RATE_LIMIT_WAIT_SECONDS = 60


def decode_responses(
    responses: DataFrame, fields: str | None = ITEM_SCHEMA
) -> DataFrame:
    """Add an ``envelope`` column with the parsed ``count`` and ``results``, or null for invalid responses.

    A response is valid if it has status 200 and its body is a single JSON object with a results
    array. Entries are parsed with the ``fields`` schema, or kept as JSON strings if it is None.
    """
    entry_type = f"struct<{fields}>" if fields else "string"
    parsed = when(
        col("status_code") == STATUS_OK,
        parse_object("body", f"count bigint, results array<{entry_type}>"),
    )
    envelope = col("envelope")
    decoded = responses.withColumn("envelope", pushdown_barrier(parsed))
    return decoded.withColumn(
        "envelope", when(envelope["results"].isNotNull(), envelope)
    )


@dataclass(frozen=True)
class FeedPages:
    """One row per requested page, with its first valid response and request statistics."""

    pages: DataFrame

    @classmethod
    def read(
        cls, responses: DataFrame, *kinds: str, fields: str | None = ITEM_SCHEMA
    ) -> FeedPages:
        """Read the feeds in ``kinds``, or all feeds by default. See ``decode_responses`` for ``fields``."""
        filtered = responses.filter(col("feed").isin(*kinds)) if kinds else responses
        return cls.from_decoded(decode_responses(filtered, fields))

    @classmethod
    def from_decoded(cls, decoded: DataFrame) -> FeedPages:
        """Aggregate ``decode_responses`` output by page. Duplicate responses are combined before the shuffle."""
        per_page = decoded.withColumn(
            "usable_id", expr("nvl2(envelope, response_id, NULL)")
        ).groupBy(*PAGE_KEY)
        aggregates = [
            "min(usable_id) AS response_id",
            "min_by(envelope.count, usable_id) AS announced",
            "min_by(envelope.results, usable_id) AS results",
            "min_by(array_size(array_compact(envelope.results)), usable_id) AS n_items",
            "count(*) AS n_responses",
            f"count_if(status_code = {STATUS_RATE_LIMITED}) AS n_rate_limited",
            f"count_if(status_code NOT IN ({STATUS_OK}, {STATUS_RATE_LIMITED})) AS n_errors",
            "max_by(status_code, response_id) AS last_status",
        ]
        return cls(per_page.agg(*map(expr, aggregates)))

    def stored(self) -> FeedPages:
        """Materialize the pages so they are decoded once and downstream reads benefit from column pruning."""
        return FeedPages(write_and_read(self.pages))

    def entries(self) -> DataFrame:
        """Explode the accepted responses into one row per non-null ``item``, with its ``feed_pos``."""
        entries = self.pages.selectExpr(
            "response_id", *PAGE_KEY, "posexplode_outer(results) AS (pos, item)"
        )
        with_position = entries.selectExpr(
            "response_id", "page_offset + pos AS feed_pos", "run_id", "feed", "item"
        )
        return with_position.filter("item IS NOT NULL")

    def items(self) -> DataFrame:
        """Flatten the decoded ``entries`` into one column per field."""
        return self.entries().select("*", "item.*").drop("item")

    def outcomes(self) -> DataFrame:
        """Return the outcome and rate-limit wait time of each page request."""
        outcome = f"""CASE
            WHEN n_items > 0 THEN 'ok'
            WHEN n_items = 0 THEN 'empty'
            WHEN last_status = {STATUS_RATE_LIMITED} THEN 'rate_limited'
            WHEN last_status = {STATUS_OK} THEN 'unreadable'
            ELSE 'failed'
        END"""
        return self.pages.selectExpr(
            *PAGE_KEY,
            "n_responses",
            "n_rate_limited",
            "n_errors",
            f"n_rate_limited * {RATE_LIMIT_WAIT_SECONDS} AS wait_seconds",
            "coalesce(n_items, 0L) AS n_items",
            f"{outcome} AS outcome",
        )

    def report_lost_pages(self, folder: str) -> int:
        """Write pages with no valid response to ``folder`` for refetching, and return their count."""
        n_failed = write_and_read(
            self.outcomes().filter("outcome NOT IN ('ok', 'empty')"), folder
        ).count()
        if n_failed:
            log.warning(
                "%d pages have no usable response; they are listed in %s",
                n_failed,
                folder,
            )
        return n_failed

    def audit_runs(self) -> DataFrame:
        """Reconcile the reported item count with the items, distinct ids and new ids received, per run and feed."""
        run_key = ["run_id", "feed"]
        per_id = (
            self.items()
            .groupBy(*run_key, "id")
            .agg(count("*").alias("n"), F.min("response_id").alias("first"))
        )
        received = per_id.groupBy(*run_key).agg(
            F.sum("n").alias("n_items"), count("*").alias("n_ids")
        )
        first_runs = per_id.groupBy("feed", "id").agg(
            min_by("run_id", "first").alias("run_id")
        )
        counts = (
            self.pages.groupBy(*run_key)
            .agg(min_by("announced", "response_id").alias("announced"))
            .join(received, run_key, "left")
            .join(
                first_runs.groupBy(*run_key).agg(count("*").alias("n_new")),
                run_key,
                "left",
            )
            .fillna(0, ["n_items", "n_ids", "n_new"])
        )
        n_missing = col("announced") - col("n_ids")
        return counts.withColumn(
            "n_missing", when(n_missing < 0, 0).otherwise(n_missing)
        )


def read_slice(
    responses: DataFrame, *kinds: str, offset: int = 1, limit: int = 10
) -> DataFrame:
    """Return the items at positions ``offset`` to ``offset + limit - 1`` for each run and feed.

    Pages that start after the slice are skipped in the scan. Earlier pages are still read, because a
    response may contain more items than requested.
    """
    end = offset + limit
    items = FeedPages.read(responses.filter(col("page_offset") < end), *kinds).items()
    return items.filter((col("feed_pos") >= offset) & (col("feed_pos") < end))


def deduplicate_items(items: DataFrame) -> DataFrame:
    """Deduplicate items by feed and id across all runs, keeping the first to arrive."""
    return first_per_key(items, ["feed", "id"], "response_id, feed_pos")


def filter_completed_runs(
    responses: DataFrame, failed_folder: str, max_retries: int = 1
) -> DataFrame:
    """Keep responses from extraction runs that fetched every page with at most ``max_retries`` failures in total.

    Every response before a page's accepted response counts as a failure unless it was rate-limited.
    Failed runs are excluded entirely and listed in ``failed_folder``.
    """
    run_key = ["run_id", "feed"]
    decoded = decode_responses(responses, "id bigint")
    attempts = write_and_read(
        decoded.selectExpr(
            *PAGE_KEY, "response_id", "status_code", "envelope IS NOT NULL AS usable"
        )
    )
    accepted = write_and_read(
        attempts.groupBy(PAGE_KEY).agg(
            expr("min(if(usable, response_id, NULL)) AS accepted_id")
        )
    )
    is_failure = expr(
        f"status_code != {STATUS_RATE_LIMITED} AND coalesce(response_id < accepted_id, true)"
    )
    outcomes = (
        attempts.join(accepted, PAGE_KEY)
        .groupBy(run_key)
        .agg(
            count_if(is_failure).alias("n_failures"),
            some(isnull("accepted_id")).alias("lost_a_page"),
        )
    )
    failed_runs = write_and_read(
        outcomes.filter(f"n_failures > {max_retries} OR lost_a_page"), failed_folder
    )
    if n_failed := failed_runs.count():
        log.warning(
            "%d extractions failed for good; they are listed in %s",
            n_failed,
            failed_folder,
        )
    return responses.join(failed_runs, run_key, "left_anti").select(responses.columns)
