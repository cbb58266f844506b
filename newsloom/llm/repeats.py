"""Exact substring deduplication: remove passages that already occur in an earlier document.

A byte is repeated if it is part of a substring of ``min_bytes`` bytes that also occurs in a document with
a smaller ``doc_id``. Texts are UTF-8, matches never cross document boundaries, and all matching is done
against the original input.

``plan_routes`` assigns candidate duplicate passages to the same shard. Each shard builds a run-length
index of its earlier passages, streams the later ones through it, and flags the positions whose matching
statistic reaches ``min_bytes``. Routes and repeat ranges are materialized, so losing an executor only
requires recomputing part of one step.

Null and short texts have no repeats. Rows with a null id are left unchanged and are never matched against.
Rows with the same id are processed independently and are not compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    struct,
    substring,
    when,
)

from newsloom.functions.expressions import pushdown_barrier
from newsloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    uint64_windows,
    flatten,
    parent_indices,
    iter_chunks,
    concat_ranges,
)
from newsloom.llm.frames import (
    annotate,
    bucket_count,
    apply_arrow_udf,
    map_buckets,
    row_key,
    materialize_and_clean_shuffle,
)
from newsloom.llm.passage_routes import merge_ranges, plan_routes
from newsloom.llm.run_length_index import (
    RunLengthIndex,
    common_prefix_lengths,
    build_suffix_array,
)
from newsloom.workspace import unique_name

_SHARD_BYTES = 2 * 2**20
_NO_DOCUMENT = np.iinfo(np.int64).max
_CUT_FIELDS = "spans array<struct<start int, end int>>, kept binary"


def find_repeats(documents: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Add ``spans`` (maximal repeated byte ranges, zero-based and end-exclusive) and ``kept`` (the remaining bytes)."""
    annotated_df, ranges_col = _with_repeat_ranges(documents, min_bytes)
    return annotate(annotated_df, _cut_ranges(ranges_col, whole_characters=False)).drop(
        ranges_col
    )


def remove_repeats(documents: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove repeated passages from ``text``, keeping every row.

    A character is removed if any of its bytes is repeated. Null text stays null.
    """
    annotated_df, ranges_col = _with_repeat_ranges(documents, min_bytes)
    has_repeats = col(ranges_col).isNotNull()
    kept_bytes = _cut_ranges(
        ranges_col, whole_characters=True, text=when(has_repeats, col("text"))
    )["kept"]
    return annotated_df.withColumn(
        "text",
        pushdown_barrier(
            when(has_repeats, kept_bytes.cast("string")).otherwise(col("text"))
        ),
    ).drop(ranges_col)


def _with_repeat_ranges(documents: DataFrame, min_bytes: int) -> tuple[DataFrame, str]:
    """Add a column of possibly overlapping repeat ranges, and return the DataFrame and the column name."""
    if min_bytes < 8:
        raise ValueError("A repeat is at least 8 bytes long.")
    texts = documents.filter(
        col("doc_id").isNotNull() & (octet_length("text") >= min_bytes)
    ).select(
        row_key().alias("row_key"),
        col("doc_id").cast("bigint"),
        col("text").cast("binary"),
    )
    routes = materialize_and_clean_shuffle(
        plan_routes(texts.drop("row_key"), min_bytes)
    )
    (n_bytes,) = routes.agg(F.sum(col("end") - col("start"))).first()
    shard = col("home") % bucket_count(documents.sparkSession, n_bytes, _SHARD_BYTES)
    passage = substring("text", col("start") + 1, col("end") - col("start"))
    passages = texts.join(routes, "doc_id").select(
        shard.alias("bucket"),
        "is_query",
        "doc_id",
        "row_key",
        "start",
        passage.alias("passage"),
    )
    matches = map_buckets(
        passages.distinct(),
        partial(_find_shard_repeats, min_bytes),
        "row_key string, start int, end int",
        "is_query",
    )

    key_col = unique_name("key")
    ranges_col = unique_name("marks")
    ranges_df = materialize_and_clean_shuffle(
        matches.groupBy("row_key")
        .agg(collect_list(struct("start", "end")))
        .toDF(key_col, ranges_col)
    )
    return (
        documents.join(ranges_df, row_key() == col(key_col), "left").drop(key_col),
        ranges_col,
    )


def _find_shard_repeats(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield the repeat ranges in a shard's query passages. The passages to index must precede the queries."""
    source_batches = []
    for batch in batches:
        source_batches.append(batch.filter(pc.invert(batch["is_query"])))
        if len(source_batches[-1]) < len(batch):
            break
    distinct_passages = (
        pa.Table.from_batches(source_batches)
        .group_by("passage", use_threads=False)
        .aggregate([("doc_id", "min")])
    )
    text, offsets = flatten(distinct_passages["passage"].combine_chunks())
    suffix_array = build_suffix_array(text)
    index = RunLengthIndex(text, suffix_array)
    min_doc_ids = _min_doc_id_per_window(
        text, offsets, distinct_passages["doc_id_min"].to_numpy(), suffix_array, window
    )

    for query_batch in chain([batch[len(source_batches[-1]) :]], batches):
        for chunk in iter_chunks(flatten(query_batch["passage"])[1], _SHARD_BYTES):
            yield _match_queries(query_batch[chunk], index, min_doc_ids, window)


def _min_doc_id_per_window(
    text: np.ndarray,
    offsets: np.ndarray,
    doc_ids: np.ndarray,
    suffix_array: np.ndarray,
    window: int,
) -> np.ndarray:
    """For each indexed position, return the smallest document id among passages containing its next ``window`` bytes."""
    min_doc_ids = np.append(np.repeat(doc_ids, np.diff(offsets)), _NO_DOCUMENT)
    min_doc_ids[_incomplete_window_positions(offsets, window)] = _NO_DOCUMENT
    text_windows = uint64_windows(text).copy()
    prev_starts = suffix_array[:-1]
    next_starts = suffix_array[1:]
    limits = np.minimum(len(text) - np.maximum(prev_starts, next_starts), window)
    group_starts = np.flatnonzero(
        np.insert(
            common_prefix_lengths(
                text_windows, prev_starts, text_windows, next_starts, limits
            )
            < window,
            0,
            True,
        )
    )
    min_doc_ids[suffix_array] = np.repeat(
        np.minimum.reduceat(min_doc_ids[suffix_array], group_starts),
        np.diff(group_starts, append=len(suffix_array)),
    )
    return min_doc_ids


def _incomplete_window_positions(offsets: np.ndarray, window: int) -> np.ndarray:
    """Return the positions that are fewer than ``window`` bytes from the end of their passage."""
    sizes = np.minimum(np.diff(offsets), window - 1)
    return concat_ranges(offsets[1:] - sizes, sizes)


def _match_queries(
    queries: pa.RecordBatch, index: RunLengthIndex, min_doc_ids: np.ndarray, window: int
) -> tuple:
    """Return each row's matches of at least ``window`` bytes in earlier documents, scanning each distinct passage once."""
    passages = queries["passage"].dictionary_encode()
    data, offsets = flatten(passages.dictionary)
    lengths, positions = index.matching_statistics(data, window)
    source_doc_ids = np.where(lengths == window, min_doc_ids[positions], _NO_DOCUMENT)
    source_doc_ids[_incomplete_window_positions(offsets, window)] = _NO_DOCUMENT

    passage_ids = passages.indices.to_numpy()
    sizes = np.diff(offsets)[passage_ids]
    is_repeated = source_doc_ids[
        concat_ranges(offsets[passage_ids], sizes)
    ] < np.repeat(queries["doc_id"].to_numpy(), sizes)
    transitions = np.flatnonzero(np.diff(is_repeated, prepend=False))
    row_offsets = sizes_to_offsets(sizes)
    rows = np.searchsorted(row_offsets, transitions[::2], "right") - 1
    shift = queries["start"].to_numpy()[rows] - row_offsets[rows]
    return (
        queries["row_key"].take(rows),
        transitions[::2] + shift,
        transitions[1::2] + shift + window - 1,
    )


def _cut_ranges(
    ranges_col: str, whole_characters: bool, text: Column | str = "text"
) -> Column:
    def remove_ranges(texts: pa.Array, ranges: pa.Array) -> tuple[pa.Array, pa.Array]:
        data, offsets = flatten(texts)
        rows = parent_indices(
            sizes_to_offsets(ranges.value_lengths().fill_null(0).to_numpy())
        )
        starts, ends = (
            offsets[rows] + field.to_numpy() for field in ranges.flatten().flatten()
        )
        if whole_characters:
            is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
            is_continuation_byte[offsets] = False
            for _ in range(3):
                starts = starts - is_continuation_byte[starts]
                ends = ends + is_continuation_byte[ends]
        # Offset by the row index so that spans from adjacent texts are not merged.
        first_indices, ends = merge_ranges(starts + rows, ends + rows)
        rows, starts = rows[first_indices], starts[first_indices]
        ends = ends - rows
        span_offsets = np.searchsorted(rows, np.arange(len(offsets)))

        segment_sizes = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        kept_bytes = data[
            np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
        ]
        spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
        )
        return to_list_array(spans, span_offsets), to_binary_array(
            kept_bytes, offsets - sizes_to_offsets(ends - starts)[span_offsets]
        )

    return apply_arrow_udf(
        remove_ranges,
        _CUT_FIELDS,
        coalesce(text, lit("")).cast("binary"),
        col(ranges_col),
    )
