"""Pack tokenised documents into training sequences by minimum bin slack (Gupta and Ho, 1999).

Chunks of equal length are interchangeable, so planning only needs a histogram of chunk lengths, which
has at most ``capacity`` entries regardless of corpus size. A single plan covers the whole corpus, and
a distributed sort then assigns each chunk its position in that plan.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, monotonically_increasing_id, struct

from newsloom.llm.arrays import to_list_array, sizes_to_offsets, concat_ranges
from newsloom.llm.frames import WorkerSingleton, annotate, annotate_texts
from newsloom.llm.vocabularies import CachedTokenEncoder, read_vocabulary
from newsloom.operators.ranking import number_rows
from newsloom.workspace import unique_name, write_and_read

_SLOT_COLUMNS = (
    "slot_length",
    "first_sequence",
    "first_offset",
    "per_sequence",
    "n_pieces",
)
_MAX_BROADCAST_SLOTS = 1_000_000


def chunk_documents(
    documents: DataFrame,
    vocabulary: str,
    capacity: int,
    eos_id: int,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise each document, append ``eos_id`` and split the result into chunks of ``capacity`` tokens.

    Only a document's last chunk may be shorter. Returns ``doc_id``, ``piece`` (zero-based chunk index),
    ``start``, ``length``, ``ids_crc32`` (a checksum of the token ids as little-endian 32-bit integers)
    and, if ``with_ids`` is set, ``ids``. A null or empty text yields only ``eos_id``. Each row is
    treated as a separate document, even if its id is null or duplicated.
    """
    encoder = WorkerSingleton(
        documents.sparkSession,
        CachedTokenEncoder,
        vocabulary,
        read_vocabulary(vocabulary),
    )

    def chunk_texts(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = encoder.get().encode(texts)
        ids, offsets = np.insert(
            ids.astype("<i4"), offsets[1:], eos_id
        ), offsets + np.arange(len(offsets))
        chunk_counts = -(-np.diff(offsets) // capacity)
        chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        chunk_offsets = np.append(
            np.repeat(offsets[:-1], chunk_counts) + chunk_indices * capacity, len(ids)
        )
        checksums = [
            zlib.crc32(ids[start:end])
            for start, end in pairwise(chunk_offsets.tolist())
        ]
        columns = {
            "piece": chunk_indices,
            "start": chunk_indices * capacity,
            "length": np.diff(chunk_offsets),
            "ids_crc32": checksums,
        }
        if with_ids:
            columns["ids"] = to_list_array(ids, chunk_offsets)
        return [
            to_list_array(
                pa.record_batch(columns).to_struct_array(),
                sizes_to_offsets(chunk_counts),
            )
        ]

    chunk_schema = "piece int, start bigint, length bigint, ids_crc32 bigint" + (
        ", ids array<int>" if with_ids else ""
    )
    chunked_df = annotate_texts(
        documents.select("doc_id", "text"),
        chunk_texts,
        f"pieces array<struct<{chunk_schema}>>",
    )
    return chunked_df.select("doc_id", inline("pieces"))


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    Every ``length`` must be between 1 and ``capacity``. Chunks of equal length are assigned in
    ``doc_id`` and ``piece`` order, so the result does not depend on the partitioning.
    """
    spark = chunks.sparkSession
    materialised_df = write_and_read(
        chunks.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("tie")
        )
    )
    length_counts = dict(
        materialised_df.groupBy("row.length").count().limit(capacity + 1).collect()
    )
    if not all(
        length is not None and 1 <= length <= capacity for length in length_counts
    ):
        raise ValueError(f"Every piece needs a length between 1 and {capacity}.")

    slots = _slots(length_counts, capacity)
    slots_df = spark.createDataFrame(slots).hint(
        "broadcast" if len(slots) <= _MAX_BROADCAST_SLOTS else "merge"
    )
    numbered_df = number_rows(
        materialised_df, ["row.length", "row.doc_id", "row.piece", "tie"], "number"
    )
    join_condition = expr(
        "row.length = slot_length AND number BETWEEN first_number AND first_number + n_pieces - 1"
    )
    position = expr(
        """struct(first_sequence + (number - first_number) DIV per_sequence AS sequence_id,
                  first_offset + (number - first_number) % per_sequence * slot_length AS offset)"""
    )
    temp_col = unique_name("place")
    return annotate(
        numbered_df.join(slots_df, join_condition).select(
            "row.*", position.alias(temp_col)
        ),
        col(temp_col),
    ).drop(temp_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its token ``ids`` and the ordered ``doc_ids`` and ``offsets`` of its chunks."""
    grouped_df = packed_df.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    )
    return grouped_df.selectExpr(
        "sequence_id",
        "flatten(parts.ids) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (multisets of lengths) and their repeat counts until ``length_counts`` is exhausted.

    Each pattern starts with the longest remaining chunk, since long chunks are the hardest to place
    (Fleszar and Hindi, 2002), and is completed with minimum slack. It remains the best choice while
    enough of its chunks are left, so all of its repeats are allocated at once.
    """
    remaining = Counter(length_counts)
    lengths = sorted(length_counts)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = Counter(
            [longest, *solve_subset_sum(lengths, remaining, capacity - longest)]
        )
        remaining[longest] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del lengths[bisect_right(lengths, length) - 1]
        yield pattern, repeats


def solve_subset_sum(
    lengths: list[int], available: Mapping[int, int], capacity: int
) -> list[int]:
    """Return the available chunk lengths with the largest sum that does not exceed ``capacity``.

    ``lengths`` must be sorted in ascending order. Bit s of the ``reachable`` bitset is set if a subset of
    the chunks tried so far sums to s. Long chunks are tried first and the search stops at an exact fit,
    which saves short chunks for filling small gaps.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for index in reversed(range(bisect_right(lengths, capacity))):
        length = lengths[index]
        for _ in range(available[length]):
            next_reachable = (reachable | reachable << length) & capacity_mask
            if next_reachable == reachable:
                break
            history.append((length, reachable))
            reachable = next_reachable
        if reachable >> capacity:
            break

    selected, total = [], reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected.append(length)
            total -= length
    return selected


def _slots(length_counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Build one row per pattern and length, with its assigned range of chunk row numbers (ordered by length)."""
    slots, first_sequence = [], 0
    for pattern, repeats in plan_sequences(length_counts, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            slots.append((length, first_sequence, offset, count, count * repeats))
            offset += length * count
        first_sequence += repeats
    columns = dict(
        zip(
            _SLOT_COLUMNS,
            np.array(sorted(slots), np.int64).reshape(-1, len(_SLOT_COLUMNS)).T.copy(),
        )
    )
    first_row_numbers = list(accumulate(columns["n_pieces"], initial=1))[:-1]
    return pa.table(
        {**columns, "first_number": pa.array(first_row_numbers, pa.int64())}
    )
