"""Streaming jobs over feed responses."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    struct,
    unix_micros,
    when,
)

from newsloom.functions.times import floor_div, to_micros
from newsloom.operators.partitioning import ensure_min_partitions
from newsloom.operators.ranking import first_per_unseen_key
from newsloom.schemas import RECORD_WITH_ORIGIN_SCHEMA
from newsloom.sources import landing
from newsloom.sources.feed import (
    PAGE_KEY,
    STATUS_OK,
    STATUS_RATE_LIMITED,
    FeedPages,
    decode_responses,
)
from newsloom.streaming.job import StreamJob
from newsloom.warehouse.keyed_table import KeyedTable
from newsloom.workspace import cached, run_concurrently, save

_PAGE_KEY_SCHEMA = "run_id bigint, feed string, page_offset bigint"
_TIMESTAMPS_PER_SLOT = 4_096


class LandItems(StreamJob):
    """Writes the first item per feed and id to the landing zone, from responses streamed in ``response_id`` order.

    Only the first valid response for each page is accepted. Responses with status 200 and an invalid body
    are written to ``<folder>/quarantine``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._pages = KeyedTable(
            spark,
            f"{folder}/accepted_pages",
            _PAGE_KEY_SCHEMA,
            PAGE_KEY,
            insert_only=True,
        )
        self._ids = KeyedTable(
            spark,
            f"{folder}/landed_ids",
            "feed string, id bigint",
            ["feed", "id"],
            insert_only=True,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_valid = col("envelope").isNotNull()
        ok_responses = decode_responses(
            ensure_min_partitions(batch).filter(col("status_code") == STATUS_OK),
            fields=None,
        )
        with cached(
            ok_responses.withColumn("body", when(~is_valid, col("body")))
        ) as decoded:
            pages = FeedPages.from_decoded(decoded.filter(is_valid)).pages
            seen_pages = self._pages.lookup(
                decoded.select(PAGE_KEY).distinct(), batch_id
            )
            feed = FeedPages(pages.join(seen_pages, PAGE_KEY, "left_anti"))
            entries = landing.with_ids(feed.entries())
            seen_ids = self._ids.lookup(
                entries.select("feed", "id").distinct(), batch_id
            )
            with cached(
                first_per_unseen_key(entries, seen_ids, "response_id, feed_pos")
            ) as new_entries:
                new_entries.count()
                lines = landing.landing_lines(new_entries)
                invalid_responses = decoded.filter(~is_valid).drop("envelope")
                run_concurrently(
                    self.spark,
                    lambda: landing.write_lines(
                        lines, f"{self.folder}/landing/batch_id={batch_id}"
                    ),
                    lambda: save(
                        invalid_responses,
                        f"{self.folder}/quarantine/batch_id={batch_id}",
                    ),
                    lambda: self._pages.upsert(feed.pages, batch_id),
                    lambda: self._ids.upsert(new_entries, batch_id),
                )

    def read(self) -> DataFrame:
        records = landing.read_records(
            self.spark, f"{self.folder}/landing", RECORD_WITH_ORIGIN_SCHEMA
        )
        return records.select("_origin.*", "*").drop("_origin", "line_id")


class RetryRecovery(StreamJob):
    """Matches each rate-limited request to the next successful response for its page within ``max_wait``.

    Responses are streamed in ``fetched_at`` order. Only those from the last ``max_wait`` are retained for
    the next batch, since later responses cannot change the outcome of an older request.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_wait: timedelta = timedelta(minutes=10),
    ):
        super().__init__(spark, folder)
        self._patience = to_micros(max_wait)
        base_schema = f"response_id bigint, {_PAGE_KEY_SCHEMA}"
        self._requests = KeyedTable(
            spark,
            f"{folder}/requests",
            f"{base_schema}, retry_id bigint, wait_ms bigint",
            ["response_id"],
        )
        self._recent = KeyedTable(
            spark,
            f"{folder}/recent",
            f"{base_schema}, status_code int, clock bigint",
            ["response_id"],
            insert_only=True,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        filtered = stream.filter(
            col("status_code").isin(STATUS_OK, STATUS_RATE_LIMITED)
        )
        return filtered.select(
            "response_id",
            *PAGE_KEY,
            "status_code",
            unix_micros("fetched_at").alias("clock"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        responses = batch.unionByName(self._recent.read(batch_id))
        (max_event_time,) = responses.agg(F.max("clock")).first()
        if max_event_time is not None:
            run_concurrently(
                self.spark,
                lambda: self._requests.upsert(self._matched(responses), batch_id),
                lambda: self._recent.replace(
                    responses.filter(col("clock") >= max_event_time - self._patience),
                    batch_id,
                ),
            )

    def _matched(self, responses: DataFrame) -> DataFrame:
        """Run a forward as-of join using a running minimum, in two steps to avoid skew from retry storms.

        Each request is first matched within its own time bucket (``moment``), a small fraction of ``max_wait``.
        Each bucket's first success is then propagated to earlier buckets in the same or the previous ``slot``.
        """
        is_success = col("status_code") == STATUS_OK
        event_time = col("clock")
        bucket_key = [*PAGE_KEY, "moment"]
        bucketed = responses.withColumns(
            {
                "moment": floor_div(
                    "clock", self._patience // _TIMESTAMPS_PER_SLOT + 1
                ),
                "success": when(is_success, struct(event_time, "response_id")),
            }
        )

        def find_next_success(partition_cols: list[str], time_col: str) -> Column:
            window = (
                Window.partitionBy(*partition_cols)
                .orderBy(desc(time_col))
                .rangeBetween(Window.unboundedPreceding, -1)
            )
            return F.min("success").over(window)

        current_slot = floor_div("moment", _TIMESTAMPS_PER_SLOT)
        first_successes = bucketed.groupBy(bucket_key).agg(
            F.min("success").alias("success")
        )
        replicated = first_successes.withColumn(
            "slot", explode(array(current_slot - 1, current_slot))
        )
        propagated = replicated.withColumn(
            "later", find_next_success([*PAGE_KEY, "slot"], "moment")
        )
        per_bucket = propagated.filter(col("slot") == current_slot).select(
            *bucket_key, "later"
        )
        matched = bucketed.withColumn(
            "at_once", find_next_success(bucket_key, "clock")
        ).join(per_bucket, bucket_key)
        within_max_wait = col("retry.clock") - event_time <= self._patience
        rate_limited = matched.filter(~is_success).withColumn(
            "retry", coalesce("at_once", "later")
        )
        return rate_limited.withColumns(
            {
                "retry_id": when(within_max_wait, col("retry.response_id")),
                "wait_ms": when(
                    within_max_wait, floor_div("retry.clock - clock", 1_000)
                ),
            }
        )

    def read(self) -> DataFrame:
        return self._requests.read()
