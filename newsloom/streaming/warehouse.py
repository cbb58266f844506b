"""Streaming jobs that maintain the history table, the latest article revisions and the star schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from newsloom.enrichment.curate import Enricher, classified_bylines, curate
from newsloom.enrichment.topics import TopicLexicon
from newsloom.operators.partitioning import ensure_min_partitions
from newsloom.sources import landing
from newsloom.sources.articles import revision
from newsloom.streaming.job import StreamJob
from newsloom.warehouse import dimensions, facts
from newsloom.warehouse.dimensions import DIMENSIONS, KEY_COLUMNS, NAME_COLUMNS
from newsloom.warehouse.history import History
from newsloom.warehouse.keyed_table import KeyedTable
from newsloom.warehouse.star import FACT_TABLE
from newsloom.workspace import cached, run_concurrently, save, write_and_read


def open_streamed_history(spark: SparkSession, folder: str) -> History:
    """Open the history table that ``CurateHistory`` writes under ``folder``."""
    return History(
        spark,
        f"{folder}/history",
        "line_id bigint, author_pos int, batch_id bigint",
        ("year", "batch_id"),
    )


class CurateHistory(StreamJob):
    """Curates landing lines and appends the result to a year-partitioned history table.

    There is no lateness cutoff: a row is written to its year partition whenever it arrives. Lines
    that are not JSON objects are written to ``<folder>/quarantine``.
    """

    def __init__(self, spark: SparkSession, folder: str, enricher: Enricher):
        super().__init__(spark, folder)
        self.history = open_streamed_history(spark, folder)
        self._enricher = enricher

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with landing.records_and_rejects(landing.with_line_ids(batch)) as (
            records,
            rejects,
        ):
            curated = curate(records, self._enricher, key="line_id", keep=("line_id",))
            run_concurrently(
                self.spark,
                lambda: self.history.replace_partitions(
                    curated.withColumn("batch_id", lit(batch_id))
                ),
                lambda: save(rejects, f"{self.folder}/quarantine/batch_id={batch_id}"),
            )

    def read(self) -> DataFrame:
        return self.history.read()


class LatestArticles(StreamJob):
    """Maintains the latest revision and the first and last fetch times per id, regardless of arrival order.

    The stream is stateless: each micro-batch is compared with the stored rows for the same ids.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "id bigint, ingest_seq bigint, title string, summary string, news_site string, "
            "updated_ts timestamp, first_fetched timestamp, last_fetched timestamp"
        )
        self._articles = KeyedTable(spark, f"{folder}/articles", schema, ["id"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        fetch_time_exprs = ["fetched_at AS first_fetched", "fetched_at AS last_fetched"]
        items = batch.withColumn("revision", revision()).selectExpr(
            "id", "revision.*", "title", "summary", "news_site", *fetch_time_exprs
        )
        with cached(self._newest(items)) as incoming:
            existing = self._articles.lookup(incoming.select("id"), batch_id)
            self._articles.upsert(
                self._newest(incoming.unionByName(existing)), batch_id
            )

    @staticmethod
    def _newest(df: DataFrame) -> DataFrame:
        latest_per_id = df.groupBy("id").agg(
            F.max(
                struct("updated_ts", "ingest_seq", "title", "summary", "news_site")
            ).alias("newest"),
            F.min("first_fetched").alias("first_fetched"),
            F.max("last_fetched").alias("last_fetched"),
        )
        return latest_per_id.select("*", "newest.*").drop("newest")

    def read(self) -> DataFrame:
        return self._articles.read()


class StarUpsert(StreamJob):
    """Upserts the three dimensions and the fact table from landing lines. Surrogate keys never change."""

    def __init__(self, spark: SparkSession, folder: str, lexicon: TopicLexicon):
        super().__init__(spark, folder)
        self._lexicon = lexicon
        self.dimensions = {
            dim: KeyedTable(
                spark,
                f"{folder}/{dim.table}",
                f"{dim.key} bigint, {dim.column} string",
                [dim.column],
                insert_only=True,
            )
            for dim in DIMENSIONS
        }
        fact_schema = ", ".join(
            f"{column} bigint" for column in [*KEY_COLUMNS, "author_count"]
        )
        self.facts = KeyedTable(
            spark, f"{folder}/{FACT_TABLE}", fact_schema, KEY_COLUMNS
        )
        last_keys_schema = "dimension_no int, member_id bigint"
        self._last_keys = KeyedTable(
            spark,
            f"{folder}/last_keys",
            last_keys_schema,
            ["dimension_no"],
            insert_only=True,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        decoded = landing.decode_lines(
            ensure_min_partitions(landing.with_line_ids(batch))
        )
        bylines = classified_bylines(landing.records(decoded), self._lexicon)
        with cached(
            facts.filter_attributed(facts.count_by_dimensions(bylines))
        ) as counts:
            matches = [
                table.lookup(counts.select(*table.keys).distinct(), batch_id)
                for table in self.dimensions.values()
            ]
            existing = dimensions.union_dimensions(matches).unionByName(
                self._last_keys.read(batch_id), allowMissingColumns=True
            )
            existing = write_and_read(existing)
            new_members = dimensions.build_new_members(counts, existing)
            members = existing.unionByName(new_members)
            last_keys = members.groupBy("dimension_no").agg(
                F.max("member_id").alias("member_id")
            )
            run_concurrently(
                self.spark,
                *(
                    partial(table.upsert, dim.rows(new_members), batch_id)
                    for dim, table in self.dimensions.items()
                ),
                partial(self._last_keys.replace, last_keys, batch_id),
            )
            self.facts.add(facts.resolve_keys(counts, members), batch_id)

    def read(self) -> DataFrame:
        df = self.facts.read()
        for dim, table in self.dimensions.items():
            df = df.join(table.read(), dim.key)
        return df.select(*NAME_COLUMNS, *KEY_COLUMNS, "author_count")
