"""Upserts on plain Parquet, for jobs that load a table incrementally."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType, TimestampType

from newsloom.functions.expressions import cast_exprs, quoted
from newsloom.operators.joins import join_with_nulls
from newsloom.operators.ranking import first_per_key
from newsloom.workspace import cached, empty_frame, glob_descending, save, touch

DELETED_COLUMN = "_deleted"

_COMMIT_MARKER = "_COMMITTED"
_MAX_IN_LIST_KEYS = 200


class _Segment(NamedTuple):
    """A folder holding the rows of loads ``first`` through ``last``, at compaction level ``level``."""

    last: int
    first: int
    level: int

    @property
    def name(self) -> str:
        return f"{self.last:012d}-{self.first}-{self.level}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, where each load writes only the rows it changes.

    Loads have increasing ids, and each writes its own segment, which becomes visible once it has a
    commit marker. A failed load is therefore invisible, and a retry is idempotent provided that it
    reads the table with ``before`` set to its own id. Reads deduplicate to the latest row per key.
    Set ``insert_only`` to skip that shuffle if each key is written only once.

    A load compacts the latest segments once ``merge_after`` of them are at the same level, so a row
    is rewritten only a logarithmic number of times. Superseded segments may be expired.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    insert_only: bool = False
    merge_after: int = 15

    def last_load(self) -> int | None:
        """Return the id of the latest committed load, or None if there is none."""
        return next((segment.last for segment in self._newest_first()), None)

    def has_load(self, load_id: int) -> bool:
        """Return whether the given load has been committed."""
        return any(segment.last == load_id for segment in self._newest_first())

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding load ``before``."""
        return self._current(self._scan(self._live_runs(before)))

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows matching ``keys_df``, whose columns are some or all of the key columns.

        Files are sorted by key, so predicate pushdown skips row groups that cannot contain a match.
        """
        df = self._scan(segments := self._live_runs(before))
        if segments:
            df = join_with_nulls(
                df.filter(_build_pushdown_filter(keys_df)),
                keys_df,
                keys_df.columns,
                "left_semi",
            )
        return self._current(df)

    def upsert(self, df: DataFrame, load_id: int) -> None:
        """Upsert ``df``, which must have one row per key. A row whose ``DELETED_COLUMN`` is true deletes its key."""
        df, live_segments, level = (
            self._stamped(df, load_id),
            self._live_runs(load_id),
            0,
        )
        while (
            sum(segment.level == level for segment in live_segments) >= self.merge_after
        ):
            level += 1
        if to_compact := [
            segment for segment in live_segments if segment.level < level
        ]:
            df = self._latest(
                self._scan(to_compact).unionByName(df)
            ).repartitionByRange(*self.keys)
        self._write(
            df,
            _Segment(load_id, to_compact[-1].first if to_compact else load_id, level),
        )

    def add(self, increments: DataFrame, load_id: int) -> None:
        """Add the non-key columns of ``increments`` to the stored values for each key."""
        sums = [
            F.sum(column).alias(column)
            for column in increments.columns
            if column not in self.keys
        ]
        with cached(increments):
            combined = increments.unionByName(
                self.lookup(increments.select(*self.keys), load_id)
            )
            self.upsert(combined.groupBy(*self.keys).agg(*sums), load_id)

    def replace(self, df: DataFrame, load_id: int) -> None:
        """Overwrite the whole table with ``df``."""
        self._write(self._stamped(df, load_id), _Segment(load_id, 0, 0))

    def _stamped(self, df: DataFrame, load_id: int) -> DataFrame:
        deleted_expr = (
            DELETED_COLUMN
            if DELETED_COLUMN in df.columns
            else f"false AS {DELETED_COLUMN}"
        )
        return df.selectExpr(
            *cast_exprs(StructType.fromDDL(self.schema)),
            deleted_expr,
            f"{load_id}L AS _load",
        )

    def _write(self, df: DataFrame, segment: _Segment) -> None:
        save(df.sortWithinPartitions(*self.keys), f"{self.folder}/{segment.name}")
        touch(self.spark, f"{self.folder}/{segment.name}/{_COMMIT_MARKER}")

    def _newest_first(self) -> Iterator[_Segment]:
        markers = glob_descending(self.spark, f"{self.folder}/*/{_COMMIT_MARKER}")
        return (
            _Segment(*map(int, marker.split("/")[-2].split("-"))) for marker in markers
        )

    def _live_runs(self, before: int | None) -> list[_Segment]:
        live_segments = []
        for segment in self._newest_first():
            if before is None or segment.last < before:
                live_segments.append(segment)
                before = segment.first
        return live_segments

    def _scan(self, segments: list[_Segment]) -> DataFrame:
        schema = f"{self.schema}, {DELETED_COLUMN} boolean, _load bigint"
        paths = [f"{self.folder}/{segment.name}" for segment in segments]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_frame(self.spark, schema)
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return df if self.insert_only else first_per_key(df, self.keys, "_load DESC")

    def _current(self, df: DataFrame) -> DataFrame:
        return (
            self._latest(df)
            .filter(f"NOT {DELETED_COLUMN}")
            .drop(DELETED_COLUMN, "_load")
        )


def _build_pushdown_filter(keys_df: DataFrame) -> Column:
    """Build a predicate that matches every key in ``keys_df`` and can be checked against Parquet statistics.

    Uses equality predicates for small key sets and min/max ranges for large ones.
    """
    # Skip timestamp columns: Spark's default encoding for them (INT96) has no statistics.
    column_types = {
        field.name: field.dataType.simpleString()
        for field in keys_df.schema
        if field.dataType != TimestampType()
    }

    def to_sql_literal(name: str, value: str | None) -> str:
        return (
            "NULL"
            if value is None
            else f"cast({quoted(value)} AS {column_types[name]})"
        )

    predicates = {}
    if (
        len(
            key_sample := keys_df.selectExpr(
                *(f"string({name})" for name in column_types)
            ).take(_MAX_IN_LIST_KEYS)
        )
        < _MAX_IN_LIST_KEYS
    ):
        for name, values in zip(column_types, map(set, zip(*key_sample))):
            # Use OR because a long IN list would be pushed down to Parquet only as a min/max range.
            predicates[name] = (
                " OR ".join(
                    f"{name} = {to_sql_literal(name, value)}" for value in values
                ),
                None in values,
            )
    else:
        range_exprs = (
            f"struct(string(min({name})), string(max({name})), some({name} IS NULL))"
            for name in column_types
        )
        for name, (min_value, max_value, has_null) in zip(
            column_types, keys_df.selectExpr(*range_exprs).first()
        ):
            predicates[name] = (
                f"{name} >= {to_sql_literal(name, min_value)} AND {name} <= {to_sql_literal(name, max_value)}",
                has_null,
            )
    conditions = (
        f"({predicate} OR {name} IS NULL AND {has_null})"
        for name, (predicate, has_null) in predicates.items()
    )
    return expr(" AND ".join(["true", *conditions]))
