"""Incremental aggregations over the stream of raw items.

Articles can arrive years after publication and must still be counted. Totals are therefore kept in
persistent tables that any batch can update, since watermarked windows would drop late data.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    count,
    count_if,
    every,
    explode,
    lit,
    unix_micros,
    when,
)

from newsloom.enrichment.curate import classified_bylines
from newsloom.enrichment.gazetteer import Gazetteer
from newsloom.enrichment.topics import TopicLexicon
from newsloom.functions.times import to_micros, month_start, time_bucket, utc_date
from newsloom.sources.articles import filter_dated_articles, with_publication_time
from newsloom.streaming.job import NewArticlesJob
from newsloom.warehouse.keyed_table import DELETED_COLUMN, KeyedTable
from newsloom.workspace import cached, run_concurrently, save


class TopicTrend(NewArticlesJob):
    """Maintains byline counts per calendar month and topic."""

    columns = ("id", "ingest_seq", "summary", "authors", "published_at")

    def __init__(self, spark: SparkSession, folder: str, lexicon: TopicLexicon):
        super().__init__(spark, folder)
        self._lexicon = lexicon
        schema = "month timestamp, category string, trend_count bigint"
        self._trend = KeyedTable(
            spark, f"{folder}/trend", schema, ["month", "category"]
        )

    def process_articles(self, articles: DataFrame, batch_id: int) -> None:
        bylines = classified_bylines(with_publication_time(articles), self._lexicon)
        per_month = bylines.groupBy(
            month_start("published_ts").alias("month"), "category"
        )
        self._trend.add(per_month.agg(count("*").alias("trend_count")), batch_id)

    def read(self) -> DataFrame:
        return self._trend.read()


class SourceActivity(NewArticlesJob):
    """Maintains on-time and late article counts per site and publication day.

    An article is late if it was fetched more than ``allowed_delay`` after publication. The full records
    of late and undated articles are also written to ``<folder>/diverted``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowed_delay: timedelta = timedelta(hours=168),
    ):
        super().__init__(spark, folder)
        self._allowed_delay = to_micros(allowed_delay)
        schema = "day date, news_site string, n_on_time bigint, n_late bigint"
        self._activity = KeyedTable(
            spark, f"{folder}/activity", schema, ["day", "news_site"]
        )

    def process_articles(self, articles: DataFrame, batch_id: int) -> None:
        is_late = (
            unix_micros("fetched_at") - unix_micros("published_ts")
            > self._allowed_delay
        )
        per_day = filter_dated_articles(articles).groupBy(
            utc_date("published_ts").alias("day"), "news_site"
        )
        counts = per_day.agg(
            count_if(~is_late).alias("n_on_time"), count_if(is_late).alias("n_late")
        )
        reason = when(col("published_ts").isNull(), "undated").when(is_late, "late")
        side_output = (
            with_publication_time(articles)
            .withColumn("reason", reason)
            .dropna(subset="reason")
        )
        run_concurrently(
            self.spark,
            lambda: self._activity.add(counts, batch_id),
            lambda: save(side_output, f"{self.folder}/diverted/batch_id={batch_id}"),
        )

    def read(self) -> DataFrame:
        return self._activity.read()


class CompanyMentions(NewArticlesJob):
    """Maintains article counts per company over sliding windows of ingestion time, with a one-day slide."""

    columns = ("id", "ingest_seq", "summary", "fetched_at")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gazetteer: Gazetteer,
        days: int = 7,
        min_articles: int = 3,
    ):
        super().__init__(spark, folder)
        self._gazetteer = gazetteer
        self._days = days
        self._min_articles = min_articles
        schema = "window_start timestamp, term string, n_articles bigint"
        self._windows = KeyedTable(
            spark, f"{folder}/windows", schema, ["window_start", "term"]
        )

    def process_articles(self, articles: DataFrame, batch_id: int) -> None:
        companies = self._gazetteer.entities(
            articles.select("id", "summary", "fetched_at"), labels=("ORG",)
        )
        counts = companies.groupBy(
            F.window("fetched_at", f"{self._days} days", "1 day"), "term"
        ).count()
        self._windows.add(
            counts.selectExpr(
                "window.start AS window_start", "term", "count AS n_articles"
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._windows.read().filter(col("n_articles") >= self._min_articles)


class CoverageWaves(NewArticlesJob):
    """Sessionizes each company's coverage into waves, which end when nothing is published for longer than ``gap``.

    Each batch upserts only the waves its articles affect. A late article can merge two waves, in
    which case the superseded row is deleted.
    """

    columns = ("id", "ingest_seq", "summary", "published_at")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gazetteer: Gazetteer,
        gap: timedelta = timedelta(hours=24),
    ):
        super().__init__(spark, folder)
        self._gazetteer, self._quiet = gazetteer, gap
        schema = "term string, first_published timestamp, last_published timestamp, n_articles bigint, n_mentions bigint"
        self._waves = KeyedTable(
            spark, f"{folder}/waves", schema, ["term", "first_published"]
        )

    def process_articles(self, articles: DataFrame, batch_id: int) -> None:
        companies = self._gazetteer.entities(
            filter_dated_articles(articles).select("id", "summary", "published_ts"),
            labels=("ORG",),
        )
        # Articles in the same time bucket always share a wave, so pre-aggregate to one row per company and bucket.
        per_bucket = companies.groupBy(
            "term", time_bucket("published_ts", self._quiet).alias("slot")
        ).agg(
            F.min("published_ts").alias("first_published"),
            F.max("published_ts").alias("last_published"),
            count("*").alias("n_articles"),
            F.sum("n_mentions").alias("n_mentions"),
        )
        with cached(
            per_bucket.drop("slot").withColumn("stored", lit(False))
        ) as intervals:
            existing_waves = self._waves.lookup(
                intervals.select("term"), batch_id
            ).withColumn("stored", lit(True))
            self._waves.upsert(
                self._changed_waves(intervals.unionByName(existing_waves)), batch_id
            )

    def _changed_waves(self, intervals: DataFrame) -> DataFrame:
        window = Window.partitionBy("term").orderBy("first_published", "stored")
        previous_end = F.max("last_published").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_wave_start = unix_micros("first_published") - unix_micros(
            previous_end
        ) > to_micros(self._quiet)
        sessionized = intervals.withColumn("opens", is_wave_start).withColumn(
            "wave", count_if("opens").over(window)
        )
        waves = sessionized.groupBy("term", "wave").agg(
            F.min("first_published").alias("start"),
            F.max("last_published").alias("last_published"),
            F.sum("n_articles").alias("n_articles"),
            F.sum("n_mentions").alias("n_mentions"),
            collect_list(when(col("stored"), col("first_published"))).alias(
                "old_starts"
            ),
            every("stored").alias("unchanged"),
        )
        keys = explode(array_union(array("start"), "old_starts"))
        changed = waves.filter(~col("unchanged")).withColumn("first_published", keys)
        return changed.withColumn(
            DELETED_COLUMN, col("first_published") != col("start")
        )

    def read(self) -> DataFrame:
        return self._waves.read()
