"""History tables: curated rows stored as Parquet, partitioned by UTC publication year."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    input_file_name,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from newsloom.enrichment.curate import Enricher, curate
from newsloom.enrichment.topics import TopicLexicon
from newsloom.functions.expressions import constant
from newsloom.functions.times import as_utc, timestamp_literal, parse_time, utc_year
from newsloom.operators.joins import join_with_nulls
from newsloom.operators.ranking import first_per_unseen_key
from newsloom.schemas import CURATED_COLUMNS, HISTORY_SCHEMA
from newsloom.sources.articles import revision, with_publication_year
from newsloom.warehouse.keyed_table import KeyedTable
from newsloom.workspace import (
    empty_frame,
    exists,
    move,
    run_concurrently,
    save,
    touch,
    unique_name,
    write_and_read,
)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def to_history_rows(curated: DataFrame) -> DataFrame:
    """Parse ``published_at`` and derive ``year`` from it. Both are null for an invalid timestamp."""
    return curated.withColumn("published_at", parse_time("published_at")).withColumn(
        "year", utc_year("published_at")
    )


def _year_predicate(years: Collection[int | None]) -> Column:
    in_years = col("year").isin([year for year in years if year is not None])
    return in_years | col("year").isNull() if None in years else in_years


def _distinct_years(df: DataFrame) -> set[int | None]:
    """Collect the distinct years. Years have at most four digits, so the result is small."""
    return {row[0] for row in df.select("year").distinct().collect()}


@dataclass(frozen=True)
class History:
    """A year-partitioned history table. ``extra_columns`` extends the schema, for example with a load id.

    Partitions rewritten from their own rows are fully staged before the originals are modified. Until
    they are copied back, reads use the staged data, and the next write completes any pending copy.
    """

    spark: SparkSession
    folder: str
    extra_columns: str = ""
    partitions: tuple[str, ...] = ("year",)
    rows_per_file: int = 250_000

    @property
    def schema(self) -> str:
        """The table schema as a DDL string."""
        return ", ".join(filter(None, [HISTORY_SCHEMA, self.extra_columns]))

    @property
    def columns(self) -> list[str]:
        """The table's column names."""
        return StructType.fromDDL(self.schema).names

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if nothing has been written yet."""
        df = self._read(self.folder)
        if staged_years := self._staged_years():
            return df.filter(
                ~coalesce(_year_predicate(staged_years), lit(False))
            ).union(self._read(f"{self._staging}/rows"))
        return df

    def read_period(self, start: datetime, end: datetime) -> DataFrame:
        """Read the rows published in ``[start, end)``, pruning partitions by year."""
        year_filter = col("year").between(
            as_utc(start).year, (as_utc(end) - timedelta(microseconds=1)).year
        )
        published = col("published_at")
        return self.read().filter(
            year_filter
            & (published >= timestamp_literal(start))
            & (published < timestamp_literal(end))
        )

    def replace(self, curated: DataFrame) -> None:
        """Overwrite the whole table, dropping any partitions absent from ``curated``."""
        self._write(to_history_rows(curated), "static")

    def replace_partitions(self, curated: DataFrame) -> None:
        """Overwrite only the partitions present in ``curated`` (dynamic partition overwrite)."""
        self.finish_rewrite()
        self._write(to_history_rows(curated), "dynamic")

    def rewrite_years(
        self,
        years: Collection[int | None],
        transform: Callable[[DataFrame], DataFrame],
        even_files: bool = False,
    ) -> None:
        """Rewrite the ``years`` partitions by applying ``transform``, whose output must stay within those years."""
        self.finish_rewrite()
        transformed = transform(self.read().filter(_year_predicate(years))).selectExpr(
            *self.columns
        )
        years_df = self.spark.range(1, numPartitions=1).select(
            explode(constant(list(years), "array<int>")).alias("year")
        )
        run_concurrently(
            self.spark,
            lambda: save(transformed, f"{self._staging}/rows", partition_by=["year"]),
            lambda: save(years_df, f"{self._staging}/years"),
        )
        touch(self.spark, f"{self._staging}/ready")
        self.finish_rewrite(even_files)
        # Clear the staged rows now that they have been copied into the table.
        save(
            empty_frame(self.spark, self.schema),
            f"{self._staging}/rows",
            partition_by=["year"],
        )

    def finish_rewrite(self, even_files: bool = False) -> None:
        """Copy any staged partitions into the table, coalesced into files of at most ``2 * rows_per_file`` rows.

        With ``even_files``, each file gets about ``rows_per_file`` rows, at the cost of a full shuffle.
        """
        if not (years := self._staged_years()):
            return
        staged = self._read(f"{self._staging}/rows")
        row_counts = dict(staged.groupBy("year").count().collect())

        def publish_partition(year: int | None) -> None:
            n_files = ceil(row_counts.get(year, 1) / self.rows_per_file)
            batch_columns = self.partitions[1:]
            df = staged.filter(_year_predicate([year])).drop("year")
            df = df.repartition(n_files) if even_files else df.coalesce(n_files)
            partition_path = (
                f"{self.folder}/year={_NULL_PARTITION if year is None else year}"
            )
            sorted_df = df.sortWithinPartitions(*batch_columns, "published_at")
            save(
                sorted_df,
                partition_path,
                partition_by=batch_columns,
                maxRecordsPerFile=str(2 * self.rows_per_file),
            )

        run_concurrently(
            self.spark, *(partial(publish_partition, year) for year in years)
        )
        move(
            self.spark,
            f"{self._staging}/ready",
            f"{self._staging}/{unique_name('finished')}",
        )

    def files_per_year(self) -> DataFrame:
        """Return file statistics per ``year``: ``n_files``, ``n_rows`` and the row count of the ``largest`` file."""
        files = self.read().groupBy("year", input_file_name()).count().groupBy("year")
        return files.agg(
            count("*").alias("n_files"),
            F.sum("count").alias("n_rows"),
            F.max("count").alias("largest"),
        )

    def compact(self) -> set[int | None]:
        """Compact the year partitions that have too many files or oversized files, and return those years.

        Their batch subpartitions are merged into one, numbered -1. Replaying one of those batches is
        then no longer idempotent, so compact only while the stream is stopped after a completed batch.
        """
        self.finish_rewrite(even_files=True)
        needs_compaction = f"n_files > ceil(n_rows / {self.rows_per_file}) OR largest > {2 * self.rows_per_file}"
        if years := _distinct_years(self.files_per_year().filter(needs_compaction)):
            self.rewrite_years(
                years,
                lambda df: df.withColumns(self._single_batch(df)),
                even_files=True,
            )
        return years

    def erase(self, condition: Column) -> None:
        """Delete the rows matching ``condition``, rewriting only the affected year partitions."""
        self.finish_rewrite()
        if years := _distinct_years(self.read().filter(condition)):
            self.rewrite_years(years, lambda df: df.filter(~condition.eqNullSafe(True)))

    def reclassify(self, lexicon: TopicLexicon) -> DataFrame:
        """Reclassify the stored summaries and return the articles whose category changed.

        Only the affected year partitions are rewritten.
        """

        def reclassify_rows(df: DataFrame) -> DataFrame:
            return lexicon.classify(df.withColumnRenamed("category", "old_category"))

        self.finish_rewrite()
        changed_rows = reclassify_rows(self.read()).filter(
            col("category") != col("old_category")
        )
        by_article = changed_rows.groupBy(
            "id", "year", "old_category", col("category").alias("new_category")
        )
        changed_articles = write_and_read(by_article.agg(count("*").alias("n_rows")))
        if years := _distinct_years(changed_articles):
            self.rewrite_years(years, reclassify_rows)
        return changed_articles

    def _single_batch(self, df: DataFrame) -> dict[str, Column]:
        return {
            name: lit(-1).cast(df.schema[name].dataType) for name in self.partitions[1:]
        }

    @property
    def _staging(self) -> str:
        return f"{self.folder}/_staging"

    def _staged_years(self) -> set[int | None]:
        if not exists(self.spark, f"{self._staging}/ready"):
            return set()
        return _distinct_years(
            self.spark.read.schema("year int").parquet(f"{self._staging}/years")
        )

    def _read(self, folder: str) -> DataFrame:
        if not exists(self.spark, folder):
            return empty_frame(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(folder)
            .selectExpr(*self.columns)
        )

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        # Rebalancing splits large partitions across files and coalesces small ones. Sorting by
        # timestamp within each file lets time-range scans skip row groups.
        sorted_df = (
            df.selectExpr(*self.columns)
            .hint("rebalance", *self.partitions)
            .sortWithinPartitions(*self.partitions, "published_at")
        )
        save(
            sorted_df,
            self.folder,
            partition_by=self.partitions,
            partitionOverwriteMode=overwrite_mode,
        )


class IncrementalHistoryTable:
    """An append-only history table that deduplicates articles by id across numbered batches."""

    def __init__(self, spark: SparkSession, folder: str, enricher: Enricher):
        self.history = History(
            spark, f"{folder}/history", "batch_no int", ("year", "batch_no")
        )
        self._seen = KeyedTable(
            spark, f"{folder}/seen_ids", "id bigint", ["id"], insert_only=True
        )
        self._enricher = enricher

    def load(self, items: DataFrame, batch_no: int) -> None:
        """Enrich and append the new articles in ``items``. Batches must be loaded in ascending order.

        Ids are committed last, so a retry of an interrupted batch overwrites its own partitions, and a
        completed batch is skipped. Articles without authors are marked as seen although they add no rows.
        """
        if self._seen.has_load(batch_no):
            return
        if batch_no < (last_batch_no := self._seen.last_load() or 0):
            raise ValueError(
                f"Batch {batch_no} cannot be loaded after batch {last_batch_no}."
            )
        new_items = write_and_read(
            first_per_unseen_key(
                items, self._seen.lookup(items.select("id").distinct()), "ingest_seq"
            )
        )
        self.history.replace_partitions(
            curate(new_items, self._enricher).withColumn("batch_no", lit(batch_no))
        )
        self._seen.upsert(new_items.select("id"), batch_no)


class LatestRevisionHistoryTable:
    """A history table that holds only the latest revision of each article.

    Each row records its revision (``ingest_seq``), the merge that wrote it (``merge_no``) and
    whether that merge 'inserted' or 'updated' the article (``change``).
    """

    def __init__(self, spark: SparkSession, folder: str, enricher: Enricher):
        self.history = History(
            spark, f"{folder}/history", "ingest_seq bigint, merge_no int, change string"
        )
        # Index revisions separately: one without authors has no history row but must still supersede older ones.
        index_schema = "id bigint, revision struct<updated_ts: timestamp, ingest_seq: bigint>, year int"
        self._revisions = KeyedTable(spark, f"{folder}/revisions", index_schema, ["id"])
        self._enricher = enricher

    def merge(self, items: DataFrame) -> int:
        """Upsert the revisions in ``items`` that are newer than the stored ones, and return the merge number.

        Only those revisions are enriched, and only their old and new year partitions are rewritten.
        ``items`` is scanned twice: for the few columns needed to compare revisions, then for the text
        of the selected ones. After a failure, retry the same items before merging any others.
        """
        merge_no = (self._revisions.last_load() or 0) + 1
        upserts = write_and_read(
            self._newer_than_stored(items).withColumn("merge_no", lit(merge_no))
        )

        def apply_upserts(df: DataFrame) -> DataFrame:
            records = _get_latest_items(items, upserts)
            new_rows = to_history_rows(
                curate(
                    records, self._enricher, keep=("ingest_seq", "merge_no", "change")
                )
            )
            # Most upserts are inserts. Materialize the updated ids so that Spark can broadcast them if they are few.
            updated_ids = write_and_read(
                join_with_nulls(
                    upserts.select("id"), df.select("id"), ["id"], "left_semi"
                )
            )
            return join_with_nulls(df, updated_ids, ["id"], "left_anti").union(
                new_rows.select(df.columns)
            )

        with_authors = upserts.filter("has_authors")
        updates = upserts.filter("stored IS NOT NULL")
        if years := _distinct_years(
            with_authors.select("year").union(updates.select("stored.year"))
        ):
            self.history.rewrite_years(years, apply_upserts)
        self._revisions.upsert(upserts, merge_no)
        return merge_no

    def _newer_than_stored(self, items: DataFrame) -> DataFrame:
        """Return each id's latest ``revision`` if it is newer than any ``stored`` one, using a single aggregation."""
        versioned = with_publication_year(items).withColumn("revision", revision())
        incoming = versioned.selectExpr(
            "id", "struct(revision, year, size(authors) > 0 AS has_authors) AS item"
        )
        existing = self._revisions.read().selectExpr(
            "id", "struct(revision, year) AS stored"
        )
        by_id = incoming.unionByName(existing, allowMissingColumns=True).groupBy("id")
        latest = by_id.agg(
            expr("max_by(item, item.revision) AS item"), expr("max(stored) AS stored")
        )
        newer = latest.filter("stored IS NULL OR item.revision > stored.revision")
        change_expr = "nvl2(stored, 'updated', 'inserted') AS change"
        return newer.selectExpr("id", "item.*", "stored", change_expr)


def _get_latest_items(items: DataFrame, upserts: DataFrame) -> DataFrame:
    """Return the latest item for each id in ``upserts``, with its ``merge_no`` and ``change``.

    Unlike a null-safe join, the aggregation produces the partitioning that enrichment needs.
    """
    required_columns = [
        column
        for column in items.drop("id").columns
        if column in {*CURATED_COLUMNS, "authors", "ingest_seq"}
    ]
    incoming = items.select(
        "id", struct(*required_columns).alias("item"), revision().alias("revision")
    )
    merge_metadata = upserts.selectExpr("id", "struct(merge_no, change) AS mark")
    by_id = incoming.unionByName(merge_metadata, allowMissingColumns=True).groupBy("id")
    latest = by_id.agg(
        expr("max_by(item, revision) AS item"), expr("max(mark) AS mark")
    )
    return latest.filter("mark IS NOT NULL").selectExpr("id", "item.*", "mark.*")
