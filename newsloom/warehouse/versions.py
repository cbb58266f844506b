"""Article version history with validity periods (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat_ws,
    count,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    sha2,
    struct,
    when,
)

from newsloom.functions.expressions import constant
from newsloom.operators.joins import join_with_nulls
from newsloom.operators.partitioning import range_bucket
from newsloom.workspace import checkpoint

TRACKED_FIELDS = ["authors", "news_site", "published_at", "summary", "title"]
ROWS_PER_TASK = 100_000

_MAX_CHUNKS = 4_096


def article_versions(items: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Collapse consecutive records with equal content into numbered versions with validity and ``changed`` fields.

    Summaries are compared by hash to avoid shuffling their text. Each id's records are sorted in a
    single task, except for skewed ids that exceed the per-task row threshold, which are split into chunks.
    """
    content_columns = [
        sha2(name, 256).alias(name) if name == "summary" else name
        for name in TRACKED_FIELDS
    ]
    valid_from = col("fetched_at").alias("valid_from")
    df = items.select(
        "id", "ingest_seq", valid_from, struct(*content_columns).alias("content")
    )

    # At most _MAX_CHUNKS ids can exceed this threshold, which bounds the collect below.
    threshold = max(rows_per_task, items.count() // _MAX_CHUNKS)
    skew_stats = items.groupBy("id").count().filter(col("count") > threshold).collect()
    if not skew_stats:
        return _build_versions_unchunked(df)
    skewed_ids = constant(
        [{"id": row.id} for row in skew_stats], "array<struct<id: bigint>>"
    )
    is_skewed = array_contains(skewed_ids, struct("id"))
    chunk = range_bucket(
        items.filter(is_skewed),
        "ingest_seq",
        sum(row["count"] for row in skew_stats) // threshold + 1,
    )
    skewed_versions = _build_versions_chunked(
        df.filter(is_skewed).withColumn("chunk", chunk)
    )
    return _build_versions_unchunked(df.filter(~is_skewed)).unionByName(skewed_versions)


def _changed_fields(previous: Column) -> Column:
    changed_names = [
        when(~col("content")[name].eqNullSafe(previous[name]), name)
        for name in TRACKED_FIELDS
    ]
    return when(previous.isNull(), "").otherwise(concat_ws(",", *changed_names))


def _find_version_starts(df: DataFrame) -> DataFrame:
    previous = col("previous")
    starts = df.filter(~col("content").eqNullSafe(previous)).withColumn(
        "changed", _changed_fields(previous)
    )
    return starts.drop("content", "previous")


def _build_versions(
    starts: DataFrame, version_no: Column, valid_to: Column
) -> DataFrame:
    versions = starts.withColumns(
        {"version_no": version_no.cast("int"), "valid_to": valid_to}
    )
    return versions.select(
        "id", "version_no", "ingest_seq", "valid_from", "valid_to", "changed"
    )


def _build_versions_unchunked(df: DataFrame) -> DataFrame:
    ingest_window = Window.partitionBy("id").orderBy("ingest_seq")
    starts = _find_version_starts(
        df.withColumn("previous", lag("content").over(ingest_window))
    )
    return _build_versions(
        starts, row_number().over(ingest_window), lead("valid_from").over(ingest_window)
    )


def _build_versions_chunked(df: DataFrame) -> DataFrame:
    """Build the same result as ``_build_versions_unchunked`` using per-chunk windows linked by chunk aggregates."""
    keys = ["id", "chunk"]
    ingest_window = Window.partitionBy(*keys).orderBy("ingest_seq")
    chunk_window = Window.partitionBy("id").orderBy("chunk")

    # Deduplicate first: rows with the same ingest_seq would all fall into one chunk.
    df = checkpoint(df.dropDuplicates(["ingest_seq"]))
    chunk_ends = df.groupBy(*keys).agg(max_by("content", "ingest_seq").alias("content"))
    joined = join_with_nulls(
        df,
        chunk_ends.select(*keys, lag("content").over(chunk_window).alias("previous")),
        keys,
    )
    previous = coalesce(lag("content").over(ingest_window), "previous")
    starts = checkpoint(_find_version_starts(joined.withColumn("previous", previous)))

    stats = starts.groupBy(*keys).agg(
        count("*").alias("n"), min_by("valid_from", "ingest_seq").alias("opens")
    )
    chunk_boundaries = stats.select(
        *keys,
        (F.sum("n").over(chunk_window) - col("n")).alias("n_before"),
        lead("opens").over(chunk_window).alias("closes"),
    )
    return _build_versions(
        join_with_nulls(starts, chunk_boundaries, keys),
        col("n_before") + row_number().over(ingest_window),
        coalesce(lead("valid_from").over(ingest_window), "closes"),
    )
