"""Read, write and validate the JSON Lines landing zone between ingestion and analysis."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    expr,
    from_json,
    inline,
    lit,
    replace,
    try_element_at,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from newsloom.functions.expressions import constant, pushdown_barrier
from newsloom.functions.json_text import overlay_fields, parse_object
from newsloom.functions.times import parse_time
from newsloom.schemas import FEED_TYPES, ITEM_SCHEMA, ITEM_FIELDS, RECORD_SCHEMA
from newsloom.workspace import cached, empty_frame, exists, save, write_and_read


def record_type() -> Column:
    """Map the ``feed`` column to its record type, or null for an unknown feed."""
    return try_element_at(constant(FEED_TYPES, "map<string, string>"), col("feed"))


def with_ids(entries: DataFrame) -> DataFrame:
    """Add an ``id`` column parsed from the raw JSON items of ``FeedPages.entries``."""
    return entries.withColumn("id", from_json("item", "id bigint")["id"])


def landing_lines(entries: DataFrame) -> DataFrame:
    """Convert the raw JSON items of ``FeedPages.entries`` to ``type`` and ``line`` columns for landing.

    Each line contains every schema field (null if missing), followed by its type and origin, then
    any extra fields from the source item.
    """
    metadata_cols = [
        record_type().alias("type"),
        expr("struct(feed, response_id) AS _origin"),
    ]
    decoded = entries.select(
        "item", *metadata_cols, inline(array(from_json("item", ITEM_SCHEMA)))
    )
    return decoded.select(
        "type", overlay_fields("item", [*ITEM_FIELDS, "type", "_origin"]).alias("line")
    )


def write_lines(lines: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with text files containing the ``line`` column, one value per line."""
    # JSON treats CR and LF alike, so replacing LF with CR safely keeps each value on one line.
    save(lines.select(replace("line", lit("\n"), lit("\r"))), folder, "text")


def _lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    text = reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    return text.selectExpr("_metadata.file_name AS file_name", "value AS line")


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Add a unique ``line_id`` column to scanned lines if it is missing.

    The id is based on the line's position in the scan, so a retried task assigns the same ids.
    """
    return (
        lines
        if "line_id" in lines.columns
        else lines.selectExpr("monotonically_increasing_id() AS line_id", "*")
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``folder`` recursively, returning each ``line`` with its ``file_name`` and ``line_id``."""
    return with_line_ids(_lines(spark.read, folder))


def stream_lines(spark: SparkSession, folder: str, **options: str | int) -> DataFrame:
    """Stream ``file_name`` and ``line`` from files arriving in ``folder`` or its subfolders."""
    return _lines(spark.readStream.options(**options), folder)


def decode_lines(lines: DataFrame, schema: str = RECORD_SCHEMA) -> DataFrame:
    """Add a ``record`` column parsed with ``schema``, or null if the line is not a single JSON object."""
    return lines.withColumn("record", pushdown_barrier(parse_object("line", schema)))


def records(decoded: DataFrame) -> DataFrame:
    """Flatten the well-formed records from ``decode_lines`` into ``line_id`` and one column per field."""
    return decoded.filter("record IS NOT NULL").select("line_id", "record.*")


@contextmanager
def records_and_rejects(lines: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the valid records and rejected lines, parsed once and cached until the context exits."""
    rejected_line = expr("if(record IS NULL, line, NULL)")
    decoded = (
        decode_lines(lines)
        .withColumn("line", rejected_line)
        .selectExpr("*", "record IS NULL AS _rejected")
    )
    with cached(decoded.select("*", "record.*").drop("record")) as flattened:
        valid_records = flattened.filter("NOT _rejected").select(
            "line_id", *ITEM_FIELDS, "type"
        )
        yield valid_records, flattened.filter("_rejected").select(lines.columns)


def read_records(
    spark: SparkSession, folder: str, schema: str = RECORD_SCHEMA
) -> DataFrame:
    """Read records from a landing folder, or return an empty DataFrame if it does not exist yet."""
    if not exists(spark, folder):
        return empty_frame(spark, f"line_id bigint, {schema}")
    return records(decode_lines(read_lines(spark, folder), schema))


def infer_fields(spark: SparkSession, folder: str) -> str:
    """Infer the DDL schema of a landing folder for ``read_records``. Requires a full scan."""
    return spark.read.json(
        folder, mode="DROPMALFORMED", lineSep="\n", recursiveFileLookup=True
    ).schema.toDDL()


def check_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``id`` and row-level validation ``status``."""
    record = col("record")
    status = (
        when(
            record.isNull(),
            when(col("line").rlike(r"\S"), "malformed").otherwise("blank"),
        )
        .when(record["id"].isNull(), "no_id")
        .when(coalesce(array_size(record["authors"]), lit(0)) == 0, "no_authors")
        .when(parse_time("record.published_at").isNull(), "bad_time")
        .otherwise("ok")
    )
    return decode_lines(lines).select(
        *lines.columns, record["id"].alias("id"), status.alias("status")
    )


def flag_duplicate_ids(validated: DataFrame) -> DataFrame:
    """Set the status to 'repeated_id' for ``check_lines`` rows whose id appears on an earlier line.

    Only duplicated ids are joined. ``validated`` is read twice and should be materialized first.
    """
    per_id = validated.groupBy("id").agg(
        F.min("line_id").alias("_first"), count("*").alias("_lines")
    )
    duplicate_ids = write_and_read(
        per_id.filter(col("_lines") > 1).select("id", "_first")
    )
    status = when(col("line_id") > col("_first"), "repeated_id").otherwise(
        col("status")
    )
    return (
        validated.join(duplicate_ids, "id", "left")
        .withColumn("status", status)
        .select(validated.columns)
    )
