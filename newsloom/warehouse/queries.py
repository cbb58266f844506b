"""Predefined warehouse jobs. Each takes a session and a ``Dataset`` folder, and writes to a new workspace."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    some,
    struct,
    when,
)

from newsloom.dataset import Dataset
from newsloom.enrichment.curate import curate
from newsloom.functions.text import is_one_of
from newsloom.functions.times import timestamp_literal
from newsloom.operators.joins import join_with_nulls
from newsloom.operators.ranking import number_rows
from newsloom.sources import landing
from newsloom.sources.articles import with_publication_year
from newsloom.warehouse import dimensions, facts, versions
from newsloom.warehouse.dimensions import AUTHOR, CATEGORY, NAME_COLUMNS
from newsloom.warehouse.history import (
    IncrementalHistoryTable,
    History,
    LatestRevisionHistoryTable,
)
from newsloom.warehouse.star import FACT_TABLE, Star, create_star
from newsloom.warehouse.terms import rebuild_terms
from newsloom.warehouse.views import Warehouse
from newsloom.workspace import checkpoint, new_workspace, run_concurrently, unique_name

STORED_DIMENSIONS = ["stored_authors", "stored_sites", "stored_categories"]
STORED_STAR = [*STORED_DIMENSIONS, "stored_facts"]

# Three common warehouse queries. Each returns a month, a dimension member's key and name, and a count.
STANDARD_STATEMENTS = {
    "trend": """SELECT date_trunc('month', published_at), category_id, category, count(*)
                FROM curated_articles JOIN dim_category USING (category) GROUP BY ALL""",
    "sources": """SELECT NULL, site_id, news_site, count(*)
                  FROM curated_articles JOIN dim_site USING (news_site) GROUP BY site_id, news_site""",
    "authors": """SELECT NULL, author_id, author_name, sum(author_count)
                  FROM fact_news JOIN dim_author USING (author_id) GROUP BY author_id, author_name""",
}


def _read_stored_members(dataset: Dataset) -> DataFrame:
    return dimensions.union_dimensions(
        [dataset.table(name) for name in STORED_DIMENSIONS]
    )


def _fetched_before(cutoff: datetime) -> Column:
    return col("fetched_at") < timestamp_literal(cutoff)


def star_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the three dimensions and the fact table, and return the facts joined to their dimension names."""
    star = create_star(spark)
    star.refresh(Dataset(spark, folder).classified_bylines)
    return star.named_facts()


def star_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the author, site and category dimensions, with consecutive surrogate keys in name order."""
    star = create_star(spark)
    star.rebuild_dimensions(Dataset(spark, folder).classified_bylines)
    return star.members().select(
        dimensions.dimension_name().alias("dimension"), "member_id", "member_name"
    )


def fact_news_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Build a fact table with overall news totals per author, site and category, including null authors and sites."""
    counts = checkpoint(
        facts.count_by_dimensions(Dataset(spark, folder).classified_bylines)
    )
    members = dimensions.assign_surrogate_keys(dimensions.distinct_names(counts))
    members = members.withColumn("member_id", col("member_id").cast("int"))
    return facts.with_news_totals(
        checkpoint(facts.resolve_keys(counts, members, match_nulls=True))
    )


def fact_append(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the feed's keys in the stored dimensions, append its facts, and return the full fact table."""
    dataset = Dataset(spark, folder)
    star = create_star(spark, "bigint")
    star.insert(FACT_TABLE, dataset.table("stored_facts"))
    star.append(dataset.classified_bylines, _read_stored_members(dataset))
    return star.table(FACT_TABLE)


def key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return all primary and foreign key violations in the stored star schema."""
    dataset = Dataset(spark, folder)
    return facts.key_violations({name: dataset.table(name) for name in STORED_STAR})


def dimension_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed's authors, sites and categories into the stored dimensions, preserving existing keys."""
    dataset = Dataset(spark, folder)
    members = checkpoint(
        dimensions.upsert_members(
            _read_stored_members(dataset), dataset.classified_bylines
        )
    )
    create_star(spark, "bigint").replace_dimensions(members)
    return members.select(
        dimensions.dimension_name().alias("dimension"),
        "member_id",
        "member_name",
        "is_new",
    )


def fact_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed into a copy of the stored star schema, leaving one fact row per author, site and category."""
    dataset = Dataset(spark, folder)
    star = create_star(spark, "bigint")
    inserts = [
        partial(star.insert, table, dataset.table(name))
        for table, name in zip(star.tables(), STORED_STAR)
    ]
    run_concurrently(spark, *inserts)
    return star.merge(dataset.classified_bylines, "feed")


def fact_rekey(spark: SparkSession, folder: str) -> DataFrame:
    """Remap the stored facts to regenerated surrogate keys, so that they still reference the same members."""
    dataset = Dataset(spark, folder)
    old_tables = _read_stored_members(dataset), dataset.table("stored_facts")
    return create_star(spark).adopt(
        *old_tables, dataset.classified_bylines, new_workspace(spark, "rekey")
    )


def star_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the facts into a cube over author, site and category, for drill-down."""
    return facts.cube(
        facts.filter_attributed(
            facts.count_by_dimensions(Dataset(spark, folder).classified_bylines)
        )
    )


def top_authors_per_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten authors of each topic by byline count."""
    counts = facts.filter_attributed(
        facts.count_by_dimensions(Dataset(spark, folder).classified_bylines)
    )
    return facts.top_authors(checkpoint(counts))


def history_incremental_load(
    spark: SparkSession,
    folder: str,
    cutoffs: tuple[datetime, ...] = (datetime(2024, 1, 1), datetime(2025, 7, 1)),
) -> DataFrame:
    """Load the history incrementally in batches split by fetch time, enriching only the new articles in each."""
    dataset = Dataset(spark, folder)
    history_table = IncrementalHistoryTable(
        spark, new_workspace(spark, "history"), dataset.dictionaries
    )
    remaining = dataset.items
    for batch_no, cutoff in enumerate(cutoffs, 1):
        history_table.load(remaining.filter(_fetched_before(cutoff)), batch_no)
        remaining = remaining.filter(~_fetched_before(cutoff))
    history_table.load(remaining, len(cutoffs) + 1)
    df = history_table.history.read()
    return df.select(
        "id",
        "author_name",
        "news_site",
        "entity_company",
        "key_words",
        "category",
        "year",
        "batch_no",
    )


def history_year_overwrite(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = datetime(2025, 7, 1),
    first_year: int = 2024,
) -> DataFrame:
    """Write the history as of ``cutoff``, overwrite the partitions from ``first_year`` onward, and return counts."""
    dataset = Dataset(spark, folder)
    history = History(spark, new_workspace(spark, "history"), "reloaded boolean")
    initial_articles = dataset.articles.filter(_fetched_before(cutoff))
    recent_articles = with_publication_year(dataset.articles).filter(
        col("year") >= first_year
    )
    history.replace(
        curate(initial_articles, dataset.dictionaries).withColumn(
            "reloaded", lit(False)
        )
    )
    history.replace_partitions(
        curate(recent_articles, dataset.dictionaries).withColumn("reloaded", lit(True))
    )
    by_year_and_category = history.read().groupBy("year", "category")
    return by_year_and_category.agg(
        count("*").alias("n_rows"),
        count_distinct(struct("id")).alias("n_articles"),
        some("reloaded").alias("reloaded"),
    )


def history_period_scan(
    spark: SparkSession,
    folder: str,
    start: datetime = datetime(2023, 7, 1),
    end: datetime = datetime(2024, 7, 1),
) -> DataFrame:
    """Write the history, and read back one publication period using partition pruning on year."""
    dataset = Dataset(spark, folder)
    history = History(spark, new_workspace(spark, "history"))
    history.replace(curate(dataset.articles, dataset.dictionaries))
    df = history.read_period(start, end)
    return df.select(
        "id",
        "author_name",
        "news_site",
        "published_at",
        "title",
        "entity_company",
        "category",
        "year",
    )


def history_merge_revisions(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2025, 7, 1)
) -> DataFrame:
    """Load the latest revisions before ``cutoff``, merge in later ones, and return each row with its change type."""
    dataset = Dataset(spark, folder)
    history_table = LatestRevisionHistoryTable(
        spark, new_workspace(spark, "history"), dataset.dictionaries
    )
    history_table.merge(dataset.items.filter(_fetched_before(cutoff)))
    last_merge_no = history_table.merge(dataset.items.filter(~_fetched_before(cutoff)))
    change = (
        when(col("merge_no") == last_merge_no, col("change"))
        .otherwise("kept")
        .alias("change")
    )
    return history_table.history.read().select(
        "id", "ingest_seq", "author_name", "title", "category", "year", change
    )


def article_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each article (SCD Type 2), with its validity period and changed fields."""
    return versions.article_versions(Dataset(spark, folder).items)


def history_reclassify(
    spark: SparkSession, folder: str, lexicon_date: date = date(2025, 1, 1)
) -> DataFrame:
    """Write the history with the lexicon from before ``lexicon_date``, backfill, and return reclassified articles."""
    dataset = Dataset(spark, folder)
    history = History(spark, new_workspace(spark, "history"))
    old_dictionaries = replace(
        dataset.dictionaries, lexicon=dataset.lexicon.before(lexicon_date)
    )
    history.replace(curate(dataset.articles, old_dictionaries))
    return history.reclassify(dataset.lexicon)


def history_compaction(
    spark: SparkSession, folder: str, rows_per_file: int = 250_000
) -> DataFrame:
    """Write one batch per landing file, as a stream would, then compact the year partitions and read them back."""
    dataset = Dataset(spark, folder)
    lineage_ddl = "line_id bigint, author_pos int, batch_id bigint"
    history = History(
        spark,
        new_workspace(spark, "history"),
        lineage_ddl,
        ("year", "batch_id"),
        rows_per_file,
    )
    batch_id = "shiftrightunsigned(xxhash64(file_name), 1) AS batch_id"
    records = (
        landing.decode_lines(dataset.lines)
        .filter("record IS NOT NULL")
        .selectExpr("line_id", batch_id, "record.*")
    )
    history.replace(
        curate(
            records, dataset.dictionaries, key="line_id", keep=("line_id", "batch_id")
        )
    )
    batch_counts = checkpoint(
        history.read()
        .groupBy("year")
        .agg(count_distinct("batch_id").alias("n_batches"))
    )
    history.compact()
    year_stats = join_with_nulls(
        batch_counts,
        checkpoint(history.files_per_year()).select("year", "n_files"),
        ["year"],
    )
    df = join_with_nulls(history.read(), year_stats, ["year"])
    return df.select(
        "line_id", "author_pos", *df.drop("line_id", "author_pos", "batch_id").columns
    )


def star_term_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Build a dimension and a bridge table for the articles' companies, people, places and keywords."""
    dataset = Dataset(spark, folder)
    return rebuild_terms(create_star(spark), dataset.articles, dataset.dictionaries)


def _populate_warehouse(
    dataset: Dataset, folder: str, **partitions: Sequence[str]
) -> tuple[History, Star]:
    history = History(dataset.spark, f"{folder}/history")
    history.replace(curate(dataset.articles, dataset.dictionaries))
    star = Star(
        dataset.spark, unique_name("news"), f"{folder}/star", partitions=partitions
    )
    star.refresh(history.read())
    return history, star


def warehouse_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history and star schema, run the standard queries in a new session, and union the results."""
    workspace = new_workspace(spark, "warehouse")
    _populate_warehouse(Dataset(spark, folder), workspace, fact_news=[CATEGORY.key])
    warehouse = Warehouse(spark, workspace)
    columns = ["month", "member_id", "member_name", "n"]
    results = [
        warehouse.sql(statement)
        .toDF(*columns)
        .withColumns({"statement": lit(name), "answer_no": lit(index)})
        for index, (name, statement) in enumerate(STANDARD_STATEMENTS.items())
    ]
    numbered = number_rows(
        reduce(DataFrame.union, results),
        ["month", desc("n"), "member_name"],
        series="answer_no",
    )
    return numbered.selectExpr(
        "statement", "int(row_no)", "month", "int(member_id)", "member_name", "n"
    )


def author_erasure(
    spark: SparkSession,
    folder: str,
    names: Sequence[str] = ("Guest Contributor", "Wire Desk"),
) -> DataFrame:
    """Write the history and star schema, erase the given authors from both, and reconcile the remaining rows."""
    history, star = _populate_warehouse(
        Dataset(spark, folder), new_workspace(spark, "warehouse")
    )
    should_erase = is_one_of(AUTHOR.column, names)
    run_concurrently(
        spark,
        partial(history.erase, should_erase),
        partial(star.erase_authors, should_erase),
    )
    reconciled = join_with_nulls(
        star.reconcile(history.read()),
        star.table(AUTHOR.table),
        [AUTHOR.column],
        "left",
    )
    return reconciled.select(*NAME_COLUMNS, "history_rows", AUTHOR.key, *facts.MEASURES)
