"""Route candidate duplicate passages to the same index shard, so that no shard needs the whole corpus.

Each sliding window of text selects an *anchor* substring based only on its own bytes (mod-sampling;
Groot Koerkamp and Pibiri, 2024), so identical windows select identical anchors. Consecutive windows
with the same anchor form a *context*. If an anchor occurs in several documents, all of its contexts go
to the same shard (``home``), where the first occurrence of each distinct context is indexed and those
from later documents are matched against the index. Text whose anchor occurs in no other document
cannot be a duplicate and is not routed.

Hashes are only used for routing. A hash match alone never marks a byte as a duplicate.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, length

from newsloom.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    factorize,
    uint64_windows,
    flatten,
    mix64,
    iter_chunks,
    concat_ranges,
    run_offsets,
)
from newsloom.llm.frames import bucket_count, map_buckets

# There is about one context per 15 bytes of text, so many are packed into each row for the shuffle.
_CONTEXT_DTYPE = np.dtype(
    [
        ("anchor", "u4"),
        ("content", "u8"),
        ("n_windows", "u1"),
        ("start", "i4"),
        ("doc", "i8"),
    ]
)
_ROUTE_DTYPE = np.dtype(
    [("home", "u4"), ("end", "i4"), ("start", "i4"), ("doc", "i8"), ("is_query", "?")]
)
_PAYLOAD_SCHEMA = "bucket bigint, contexts binary, routes binary"

_SCAN_BYTES = 2**17
_MAX_BUFFERED_CHUNKS = 4
_TEXT_BYTES_PER_BUCKET = 8 * 2**20
_SHARD_KEY_SPAN_BYTES = 2**14
_NO_START = 2**31 - 1
_HOT_ANCHOR_THRESHOLD = 8
_MAX_HOT_ANCHORS = 2**16
_LOW_32_MASK = np.uint64(2**32 - 1)


def plan_routes(texts: DataFrame, window: int, portion: int = 2**18) -> DataFrame:
    """Return the byte ranges (``doc_id``, ``start``, ``end``) to index, or match if ``is_query``, per ``home`` shard.

    ``texts`` must have a non-null ``doc_id`` and a non-null binary ``text``. Any ``window`` bytes that
    also occur under a smaller id are covered by a query whose shard indexes such an occurrence.

    Skew from frequent text is handled in two ways. First, contexts are deduplicated map-side in chunks
    of about ``portion``, so only one document's copies are shuffled, and again reduce-side whenever the
    buffer fills. Second, hot anchors (those with many distinct contexts) are split up by routing each
    of their windows by its own hash.
    """
    (n_bytes,) = texts.agg(F.sum(length("text"))).first()
    n_buckets = bucket_count(texts.sparkSession, n_bytes, _TEXT_BYTES_PER_BUCKET)
    anchor_counts_df = texts.mapInArrow(
        partial(_find_hot_anchors, window, portion), "anchor bigint, size bigint"
    )
    top_anchor_rows = (
        anchor_counts_df.groupBy("anchor")
        .sum("size")
        .orderBy(desc("sum(size)"), "anchor")
        .take(_MAX_HOT_ANCHORS)
    )
    hot_anchors = np.array([row["anchor"] for row in top_anchor_rows], np.int64).view(
        np.uint64
    )

    # A task's output depends on row order, so sort to keep task retries deterministic.
    sorted_df = texts.sortWithinPartitions("doc_id", "text")
    by_anchor_df = sorted_df.mapInArrow(
        partial(_route_map_side, window, portion, hot_anchors, n_buckets),
        _PAYLOAD_SCHEMA,
    )
    reduce_bucket = partial(_route_reduce_side, window, portion, n_buckets)
    by_document_df = map_buckets(
        by_anchor_df,
        reduce_bucket,
        "bucket bigint, routes binary",
        "contexts",
        "routes",
    )
    return map_buckets(
        by_document_df,
        _unpack_routes,
        "home bigint, end int, start int, doc_id bigint, is_query boolean",
    )


def _hash_ranges(
    words: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int, max_size: int
) -> np.ndarray:
    """Hash each byte range. Sizes must be between 8 and ``max_size`` bytes."""
    hashes = mix64(np.broadcast_to(sizes, len(starts)).astype(np.uint64))
    last_word_starts = starts + sizes - 8
    for offset in range(0, max_size, 8):
        hashes = mix64(hashes ^ words[np.minimum(starts + offset, last_word_starts)])
    return hashes


def _anchor_positions(words: np.ndarray, window: int, n_candidates: int) -> np.ndarray:
    """Return each window's anchor position, using the offset of its 8-byte minimizer modulo ``n_candidates``."""
    n_windows = len(words) - window
    span = min(2 * n_candidates, window - 7)
    covered = 1
    minimizers = (words * HASH_MULTIPLIER) & ~_LOW_32_MASK | np.arange(
        len(words), dtype=np.uint64
    )
    while covered < span:
        step = min(covered, span - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    positions = minimizers[:n_windows].astype(np.int32)
    return positions - np.int32(n_candidates) * (
        positions >= np.arange(n_candidates, n_windows + n_candidates, dtype=np.int32)
    )


def _scan(
    batch: pa.RecordBatch, window: int, crowded: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a batch's contexts and their full anchor hashes, scanning the text in cache-sized blocks."""
    data, text_offsets = flatten(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    n_candidates = min(max((window - 7) // 2, 1), 255)
    for offset in range(0, len(data) - window + 1, _SCAN_BYTES):
        words = uint64_windows(data[offset : offset + _SCAN_BYTES + window - 1]).copy()
        positions = _anchor_positions(words, window, n_candidates)
        first_row, stop_row = np.searchsorted(
            text_offsets, [offset, offset + len(words)], "right"
        )
        doc_ends = text_offsets[first_row:stop_row] - offset
        cross_doc_windows = concat_ranges(
            doc_ends - window + 1, np.full(len(doc_ends), window - 1)
        )
        positions[
            cross_doc_windows[
                (cross_doc_windows >= 0) & (cross_doc_windows < len(positions))
            ]
        ] = -1

        runs = run_offsets(positions)
        is_valid = positions[runs[:-1]] >= 0
        starts = runs[:-1][is_valid]
        counts = np.diff(runs)[is_valid]
        anchors = _hash_ranges(
            words,
            positions[starts],
            window - n_candidates + 1,
            window - n_candidates + 1,
        )
        if len(crowded):
            is_hot = (
                crowded.take(np.searchsorted(crowded, anchors), mode="clip") == anchors
            )
            hot_starts = concat_ranges(starts[is_hot], counts[is_hot])
            starts = np.append(starts[~is_hot], hot_starts)
            counts = np.append(counts[~is_hot], np.ones_like(hot_starts))
            anchors = np.append(
                anchors[~is_hot], _hash_ranges(words, hot_starts, window, window)
            )

        rows = first_row - 1 + np.searchsorted(doc_ends, starts, "right")
        content_hashes = _hash_ranges(
            words, starts, counts + window - 1, n_candidates + window - 1
        )
        yield _to_structured_array(
            _CONTEXT_DTYPE,
            anchors,
            content_hashes,
            counts,
            starts + offset - text_offsets[rows],
            doc_ids[rows],
        ), anchors


def _iter_contexts(
    batches: Iterator[pa.RecordBatch], window: int, portion: int, crowded: np.ndarray
) -> Iterator[list[np.ndarray]]:
    """Buffer the output of ``_scan`` and yield it in chunks of about ``portion`` contexts."""
    buffer, size, crowded = [], 0, np.sort(crowded)
    for batch in batches:
        for contexts, anchors in _scan(batch, window, crowded):
            buffer.append((contexts, anchors))
            if (size := size + len(contexts)) >= portion:
                yield [_concatenate(arrays) for arrays in zip(*buffer)]
                buffer, size = [], 0
    if size:
        yield [_concatenate(arrays) for arrays in zip(*buffer)]


def _find_hot_anchors(
    window: int, portion: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the anchors that have many distinct contexts within one chunk, with their context counts."""
    for contexts, anchors in _iter_contexts(
        batches, window, portion, np.empty(0, np.uint64)
    ):
        content_ids = factorize(contexts["content"])
        anchor_by_content = np.empty(content_ids.max() + 1, np.int64)
        anchor_by_content[content_ids] = anchors.view(np.int64)
        unique_anchors, counts = np.unique(anchor_by_content, return_counts=True)
        yield pa.record_batch(
            {
                "anchor": unique_anchors[counts >= _HOT_ANCHOR_THRESHOLD],
                "size": counts[counts >= _HOT_ANCHOR_THRESHOLD],
            }
        )


def _route_map_side(
    window: int,
    portion: int,
    crowded: np.ndarray,
    n_buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Route duplicate contexts within each chunk, and send those from the earliest document to their anchor's bucket."""
    for contexts, anchors in _iter_contexts(batches, window, portion, crowded):
        content_ids = factorize(contexts["content"])
        first_indices = np.flatnonzero(
            contexts["doc"] == _group_min(contexts["doc"], content_ids)
        )
        buckets, payloads = _serialize_by_bucket(
            contexts.take(first_indices),
            anchors[first_indices] >> np.uint64(32),
            n_buckets,
        )
        yield pa.record_batch(
            {
                "bucket": buckets,
                "contexts": payloads,
                "routes": pa.repeat(b"", len(buckets)),
            }
        )
        buckets, payloads = _bucket_by_document(
            _merge_overlapping_routes(_build_routes(contexts, content_ids, window)),
            n_buckets,
        )
        yield pa.record_batch(
            {
                "bucket": buckets,
                "contexts": pa.repeat(b"", len(buckets)),
                "routes": payloads,
            }
        )


def _route_reduce_side(
    window: int, portion: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Route a bucket's contexts by anchor, and forward the routes built map-side.

    Duplicates are routed and dropped whenever the buffer fills, so memory scales with distinct contexts only.
    """
    buffer = []
    size = 0
    limit = _MAX_BUFFERED_CHUNKS * portion
    for batch in batches:
        yield _bucket_by_document(flatten(batch["routes"], _ROUTE_DTYPE)[0], n_buckets)
        batch_contexts, offsets = flatten(batch["contexts"], _CONTEXT_DTYPE)
        for rows in iter_chunks(offsets, portion):
            buffer.append(batch_contexts[offsets[rows.start] : offsets[rows.stop]])
            if (size := size + len(buffer[-1])) > limit:
                deduplicated, routes = _deduplicate_contexts(
                    _concatenate(buffer), window
                )
                buffer = [deduplicated]
                size = len(deduplicated)
                limit = max(limit, 2 * len(deduplicated))
                yield _bucket_by_document(routes, n_buckets)
    contexts = _concatenate(buffer)
    yield _bucket_by_document(
        _build_routes(contexts, factorize(contexts["anchor"]), window), n_buckets
    )


def _deduplicate_contexts(
    contexts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct context's occurrences in its earliest document, and routes covering the duplicates."""
    content_ids = factorize(contexts["content"])
    first_indices = np.flatnonzero(
        contexts["doc"] == _group_min(contexts["doc"], content_ids)
    )
    _, unique_indices = np.unique(
        content_ids[first_indices] << 32 | contexts["start"][first_indices],
        return_index=True,
    )
    return contexts.take(first_indices[unique_indices]), _build_routes(
        contexts, content_ids, window
    )


def _unpack_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    routes = _merge_overlapping_routes(
        flatten(pa.concat_batches(batches)["routes"], _ROUTE_DTYPE)[0]
    )
    yield [routes[name].copy() for name in _ROUTE_DTYPE.names]


def _build_routes(
    contexts: np.ndarray, group_ids: np.ndarray, window: int
) -> np.ndarray:
    """Route each group of contexts that spans multiple documents to a single shard.

    The shard key hashes the document and region of the group's first occurrence, so the many anchors
    of a long duplicated passage share a shard and their ranges can be merged.
    """
    min_doc, max_doc = _group_min(contexts["doc"], group_ids), ~_group_min(
        ~contexts["doc"], group_ids
    )
    shared_indices = np.flatnonzero(min_doc < max_doc)
    contexts, group_ids, min_doc, max_doc = (
        array.take(shared_indices) for array in (contexts, group_ids, min_doc, max_doc)
    )
    doc_ids = contexts["doc"].copy()
    starts = contexts["start"]
    regions = (
        _group_min(np.where(doc_ids == min_doc, starts, _NO_START), group_ids)
        // _SHARD_KEY_SPAN_BYTES
    )
    shard_keys = mix64(mix64(min_doc.view(np.uint64)) + regions.astype(np.uint64))
    routes = _to_structured_array(
        _ROUTE_DTYPE,
        shard_keys,
        starts + contexts["n_windows"] + (window - 1),
        starts,
        doc_ids,
        False,
    )
    content_ids = factorize(contexts["content"])
    is_first_doc = doc_ids == _group_min(doc_ids, content_ids)
    index_routes = routes.compress(
        (doc_ids < max_doc)
        & is_first_doc
        & (starts == _group_min(np.where(is_first_doc, starts, _NO_START), content_ids))
    )
    routes["is_query"] = True
    return _concatenate([index_routes, routes.compress(doc_ids > min_doc)])


def _merge_overlapping_routes(routes: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent routes with the same document, shard and ``is_query`` flag."""
    group_ids = factorize(
        factorize(routes["doc"]) << 33
        | routes["home"].astype(np.int64) << 1
        | routes["is_query"]
    )
    first_indices, ends = merge_ranges(
        group_ids << 32 | routes["start"], group_ids << 32 | routes["end"]
    )
    merged = routes.take(first_indices)
    merged["end"] = ends & (2**32 - 1)
    return merged


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges. Return each merged range's first input index and end, ordered by start."""
    order = np.argsort(starts)
    running_max_end = np.maximum.accumulate(ends[order])
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = starts[order[1:]] > running_max_end[:-1]
    return order[is_boundary[:-1]], running_max_end[is_boundary[1:]]


def _group_min(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the group minimum for each element."""
    minimums = np.full(
        group_ids.max(initial=0) + 1, np.iinfo(values.dtype).max, values.dtype
    )
    np.minimum.at(minimums, group_ids, np.ascontiguousarray(values))
    return minimums[group_ids]


def _to_structured_array(dtype: np.dtype, *columns: np.ndarray | bool) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def _concatenate(arrays: list[np.ndarray]) -> np.ndarray:
    """Concatenate arrays as raw bytes to avoid NumPy's field-by-field copy of structured records."""
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(
        arrays[0].dtype
    )


def _bucket_by_document(
    routes: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, pa.Array]:
    return _serialize_by_bucket(
        routes, mix64(routes["doc"].astype(np.uint64)), n_buckets
    )


def _serialize_by_bucket(
    records: np.ndarray, hashes: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, pa.Array]:
    """Hash-partition the records and return the non-empty bucket ids with one binary payload per bucket."""
    keys = np.sort(
        (hashes % np.uint64(n_buckets)).astype(np.int64) << 32 | np.arange(len(records))
    )
    offsets = run_offsets(keys >> 32)
    return keys[offsets[:-1]] >> 32, to_binary_array(
        records.take(keys & (2**32 - 1)), offsets
    ).cast(pa.binary())
