"""The four catalog tables of the star schema and their load operations."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from newsloom.functions.expressions import cast_exprs, quoted
from newsloom.warehouse import dimensions, facts
from newsloom.warehouse.dimensions import (
    AUTHOR,
    DIMENSIONS,
    KEY_COLUMNS,
    NAME_COLUMNS,
    Dimension,
)
from newsloom.workspace import (
    check_replaceable,
    checkpoint,
    glob_descending,
    make_folder,
    new_workspace,
    run_concurrently,
    save,
    touch,
    unique_name,
    write_and_read,
)

log = logging.getLogger(__name__)

FACT_TABLE = "fact_news"


def read_current_tables(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """Read the current version of the four tables at ``location`` without using a catalog."""
    return _read_tables(spark, _list_table_folders(spark, location)[0])


def _columns(key_type: str) -> dict[str, dict[str, str]]:
    tables = {
        dim.table: {dim.key: key_type, dim.column: "string"} for dim in DIMENSIONS
    }
    return tables | {
        FACT_TABLE: dict.fromkeys(KEY_COLUMNS, key_type)
        | dict.fromkeys(facts.MEASURES, "bigint")
    }


def _to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{column} {dtype}" for column, dtype in columns.items())


def _read_tables(
    spark: SparkSession, folder: str, key_type: str = "bigint"
) -> dict[str, DataFrame]:
    schemas = {name: _to_ddl(columns) for name, columns in _columns(key_type).items()}
    return {
        name: spark.read.schema(schema).parquet(f"{folder}/{name}")
        for name, schema in schemas.items()
    }


def _list_committed_versions(spark: SparkSession, location: str) -> list[str]:
    """Return the names of the committed versions, newest first."""
    return [
        marker.rpartition(".")[2]
        for marker in glob_descending(spark, f"{location}/commits/*")
    ]


def _list_table_folders(spark: SparkSession, location: str) -> list[str]:
    """Return the current version's folder, followed by those of the superseded versions."""
    return [
        *(
            f"{location}/versions/{name}"
            for name in _list_committed_versions(spark, location)
        ),
        location,
    ]


class Star:
    """A star schema of ``dim_author``, ``dim_site``, ``dim_category`` and ``fact_news`` in one database.

    The database and tables are created if they do not exist. They are stored under ``location``, which
    defaults to the database location. All table state is kept there, so the tables can be reopened
    even by a session without a persistent catalog. The catalog cannot enforce key constraints, so
    use ``key_violations`` to validate them.

    ``partitions`` optionally sets partition columns for new tables, such as ``category_id`` for the facts.
    Tables are unpartitioned by default: partitioning a dimension by its key would give one row per partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str | None = None,
        key_type: str = "int",
        partitions: Mapping[str, Sequence[str]] | None = None,
    ):
        if not re.fullmatch(r"\w+(\.\w+)?", database):
            raise ValueError(f"Not a database name: {database!r}")
        self.spark = spark
        self.database = database
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} {self._location_clause(location) if location else ''}"
        )
        self.location = location or spark.catalog.getDatabase(database).locationUri
        self._key_type = key_type
        self._columns = _columns(key_type)
        current_folder = _list_table_folders(spark, self.location)[0]
        self._partitions = {
            name: self._stored_partitions(f"{current_folder}/{name}")
            or (partitions or {}).get(name, ())
            for name in self._columns
        }
        self._register()

    def table(self, name: str) -> DataFrame:
        """Read one of the four tables by name."""
        return self.spark.table(f"{self.database}.{name}").selectExpr(
            *self._columns[name]
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the three dimensions and the fact table, keyed by table name."""
        return {
            name: self.table(name)
            for name in [*(dim.table for dim in DIMENSIONS), FACT_TABLE]
        }

    def members(self) -> DataFrame:
        """Return the union of the three dimension tables."""
        return dimensions.union_dimensions(
            [self.table(dim.table) for dim in DIMENSIONS]
        )

    def named_facts(self) -> DataFrame:
        """Return the fact table joined to its dimension names."""
        df = self.table(FACT_TABLE)
        for dim in DIMENSIONS:
            df = df.join(self.table(dim.table), dim.key)
        return df.select(*KEY_COLUMNS, *NAME_COLUMNS, *facts.MEASURES)

    def reconcile(self, history: DataFrame) -> DataFrame:
        """Return ``history_rows`` and the fact measures per author, site and category found in either table."""
        history_rows = history.select(*NAME_COLUMNS, lit(1).alias("history_rows"))
        grouped = history_rows.unionByName(
            self.named_facts(), allowMissingColumns=True
        ).groupBy(*NAME_COLUMNS)
        return grouped.agg(
            count("history_rows").alias("history_rows"),
            *(F.sum(name).alias(name) for name in facts.MEASURES),
        )

    def key_violations(self) -> DataFrame:
        """Return the primary and foreign key violations. The result is empty if all keys are valid."""
        return facts.key_violations(self.tables())

    def insert(self, table: str, df: DataFrame, overwrite: bool = False) -> None:
        """Append ``df`` to a table, or overwrite the table with it, matching columns by name."""
        qualified_name = f"{self.database}.{table}"
        df.selectExpr(
            *cast_exprs(self.spark.table(qualified_name).schema)
        ).write.insertInto(qualified_name, overwrite)

    def store(self, table: str, df: DataFrame) -> DataFrame:
        """Create or overwrite an additional table in the database, and read it back from the catalog."""
        check_replaceable(
            self.spark, folder := make_folder(self.spark, f"{self.location}/{table}")
        )
        df.write.saveAsTable(
            f"{self.database}.{table}", "parquet", "overwrite", path=folder
        )
        return self.spark.table(f"{self.database}.{table}")

    def replace_dimensions(
        self, members: DataFrame, dims: Sequence[Dimension] = DIMENSIONS
    ) -> None:
        """Overwrite the dimension tables with ``members``, which should already be materialized."""
        writes = [
            partial(self.insert, dim.table, dim.rows(members), overwrite=True)
            for dim in dims
        ]
        run_concurrently(self.spark, *writes)

    def rebuild_dimensions(
        self, df: DataFrame, dims: Sequence[Dimension] = DIMENSIONS
    ) -> None:
        """Overwrite the dimension tables with the distinct names in ``df``, assigning keys from 1 in name order."""
        self.replace_dimensions(
            dimensions.assign_surrogate_keys(dimensions.distinct_names(df, dims)), dims
        )

    def rebuild_facts(self, counts: DataFrame) -> None:
        """Overwrite the facts from materialized ``counts`` using the stored keys. Null authors or sites are dropped."""
        self.insert(
            FACT_TABLE,
            facts.with_row_counts(facts.resolve_keys(counts, self.members())),
            overwrite=True,
        )

    def refresh(self, curated: DataFrame) -> None:
        """Rebuild the dimensions and then the facts from a single materialized aggregation of the curated rows."""
        counts = write_and_read(facts.count_by_dimensions(curated))
        self.rebuild_dimensions(counts)
        self.rebuild_facts(counts)

    def append(self, curated: DataFrame, members: DataFrame | None = None) -> int:
        """Append the facts of a load, and return the number of curated rows dropped because no key matched.

        Names are looked up in ``members``, which defaults to the stored dimensions. Existing rows are unchanged.
        """
        counts = write_and_read(facts.count_by_dimensions(curated))
        unique_members = dimensions.deduplicate_members(
            self.members() if members is None else members
        )
        new_facts = checkpoint(
            facts.sum_by_keys(facts.resolve_keys(counts, unique_members))
        )
        diff = (
            counts.select("author_count")
            .union(new_facts.select(-col("author_count")))
            .agg(F.sum("author_count"))
        )
        self.insert(FACT_TABLE, facts.with_row_counts(new_facts))
        (unmatched_count,) = diff.first()
        if unmatched_count:
            log.warning(
                "%d curated rows have a null or unknown name and were left out of the facts",
                unmatched_count,
            )
        return unmatched_count or 0

    def merge(self, curated: DataFrame, load_id: str) -> DataFrame:
        """Upsert a load into the dimensions and facts; return one fact row per composite key with its ``change``.

        Writes a new version of all four tables to ``<location>/versions/<load_id>``, and quarantines
        existing rows with a null key there under ``null_keys``. The merge is idempotent: each ``load_id``
        is applied only once, even across sessions.
        """
        self._register()
        if load_id not in _list_committed_versions(self.spark, self.location):
            self._commit(load_id, partial(self._write_merged, curated))
        schema = f"{self.table(FACT_TABLE).schema.toDDL()}, change string"
        merged_facts = self.spark.read.schema(schema).parquet(
            f"{self.location}/versions/{load_id}/{FACT_TABLE}"
        )
        return merged_facts.select(*self._columns[FACT_TABLE], "change")

    def erase_authors(self, condition: Column) -> None:
        """Delete the authors whose ``author_name`` matches ``condition``, and their facts. Other keys are unchanged.

        The remaining rows are committed as a new version before the authors are purged from superseded
        versions, so an interrupted run loses no data and a rerun completes the erasure.
        """

        def exclude_authors(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
            """Return the changed tables, if any. Facts come first because filtering them needs the old author rows."""
            erased_authors = tables[AUTHOR.table].filter(condition)
            remaining_facts = tables[FACT_TABLE].join(
                erased_authors, AUTHOR.key, "left_anti"
            )
            remaining_authors = tables[AUTHOR.table].filter(~condition.eqNullSafe(True))
            return (
                {}
                if erased_authors.isEmpty()
                else {FACT_TABLE: remaining_facts, AUTHOR.table: remaining_authors}
            )

        self._register()
        if changed := exclude_authors(self.tables()):
            members = dimensions.union_dimensions(
                [changed.get(dim.table, self.table(dim.table)) for dim in DIMENSIONS]
            )
            fact_counts = checkpoint(
                changed[FACT_TABLE].select(*KEY_COLUMNS, "author_count")
            )
            self._commit(
                unique_name("erasure"),
                partial(self._write_tables, members, fact_counts),
            )
        for folder in _list_table_folders(self.spark, self.location)[1:]:
            for name, df in exclude_authors(
                _read_tables(self.spark, folder, self._key_type)
            ).items():
                save(
                    checkpoint(df),
                    f"{folder}/{name}",
                    partition_by=self._partitions[name],
                )

    def _write_merged(self, curated: DataFrame, folder: str) -> None:
        counts = write_and_read(facts.count_by_dimensions(curated))
        members = checkpoint(dimensions.upsert_members(self.members(), counts))
        old_facts = self.table(FACT_TABLE)
        new_facts = facts.resolve_keys(counts, dimensions.deduplicate_members(members))
        self._write_tables(
            members,
            checkpoint(facts.merge(old_facts.filter(facts.has_all_keys()), new_facts)),
            folder,
        )
        save(old_facts.filter(~facts.has_all_keys()), f"{folder}/null_keys")

    def _write_tables(
        self, members: DataFrame, fact_counts: DataFrame, folder: str
    ) -> None:
        def write_table(name: str, df: DataFrame) -> None:
            typed = df.withColumns(
                {
                    column: col(column).cast(dtype)
                    for column, dtype in self._columns[name].items()
                }
            )
            save(typed, f"{folder}/{name}", partition_by=self._partitions[name])

        run_concurrently(
            self.spark,
            *(partial(write_table, dim.table, dim.rows(members)) for dim in DIMENSIONS),
        )
        write_table(FACT_TABLE, facts.with_row_counts(fact_counts))

    def _commit(self, version: str, write_tables: Callable[[str], None]) -> None:
        """Write the tables to a new version folder, then make that version current with a single commit marker."""
        if not re.fullmatch(r"[^\W_][\w-]*", version):
            raise ValueError(f"Not a load id: {version!r}")
        write_tables(f"{self.location}/versions/{version}")
        touch(
            self.spark,
            f"{self.location}/commits/{len(_list_committed_versions(self.spark, self.location)):012d}.{version}",
        )
        self._register()

    def _register(self) -> None:
        """Register the current version of each table in the catalog."""
        current_folder, *superseded_folders = _list_table_folders(
            self.spark, self.location
        )
        for name, columns in self._columns.items():
            table = f"{self.database}.{name}"
            folder = f"{current_folder}/{name}"
            check_replaceable(self.spark, folder)
            partition_columns = ", ".join(self._partitions[name])
            location_sql = self._location_clause(folder)
            partition_sql = (
                f"PARTITIONED BY ({partition_columns})" if partition_columns else ""
            )
            if superseded_folders and partition_columns:
                # Drop the table to clear stale partition locations. It is external, so its files are not deleted.
                self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} ({_to_ddl(columns)}) USING parquet {partition_sql} {location_sql}"
            )
            if partition_columns:
                self.spark.catalog.recoverPartitions(table)
            elif superseded_folders:
                self.spark.sql(f"ALTER TABLE {table} SET {location_sql}")

    def _stored_partitions(self, folder: str) -> list[str]:
        subfolder = next(glob_descending(self.spark, f"{folder}/*=*"), None)
        return (
            [
                subfolder.rpartition("/")[2].partition("=")[0],
                *self._stored_partitions(subfolder),
            ]
            if subfolder
            else []
        )

    def _location_clause(self, folder: str) -> str:
        # Use a fully qualified URI: the catalog resolves relative paths against its warehouse directory.
        return f"LOCATION {quoted(make_folder(self.spark, folder))}"

    def adopt(
        self,
        old_members: DataFrame,
        old_facts: DataFrame,
        curated: DataFrame,
        folder: str,
    ) -> DataFrame:
        """Migrate another star schema into this one with new surrogate keys; return the facts with ``n_old_rows``.

        The new dimensions contain the names from both ``old_members`` and ``curated``. The old-to-new key
        mapping is written to ``<folder>/key_map``, and fact rows with a null, unknown or ambiguous key to
        ``<folder>/quarantine``.
        """
        names = (
            old_members.select(dimensions.MEMBER_NATURAL_KEY)
            .union(dimensions.distinct_names(curated))
            .distinct()
        )
        members = dimensions.assign_surrogate_keys(names)
        new_id = col("new_id").cast(
            self.table(FACT_TABLE).schema[KEY_COLUMNS[0]].dataType
        )
        key_pairs = dimensions.key_map(old_members, members).withColumn(
            "new_id", new_id
        )
        _, key_map = run_concurrently(
            self.spark,
            lambda: self.replace_dimensions(members),
            lambda: write_and_read(key_pairs, f"{folder}/key_map"),
        )
        mapped_facts = facts.with_new_keys(old_facts, key_map)
        is_unresolved = col("new_keys").isNull()
        save(
            mapped_facts.filter(is_unresolved).drop("new_keys"), f"{folder}/quarantine"
        )
        grouped = (
            mapped_facts.filter(~is_unresolved)
            .select("new_keys.*", "author_count")
            .groupBy(*KEY_COLUMNS)
        )
        aggregations = [
            expr("count(*) AS n_old_rows"),
            expr("coalesce(sum(author_count), 0) AS author_count"),
        ]
        rekeyed_facts = checkpoint(grouped.agg(*aggregations))
        self.insert(FACT_TABLE, facts.with_row_counts(rekeyed_facts), overwrite=True)
        return rekeyed_facts


def create_star(spark: SparkSession, key_type: str = "int") -> Star:
    """Create an empty star schema in a new database and workspace."""
    return Star(spark, unique_name("news"), new_workspace(spark, "star"), key_type)
