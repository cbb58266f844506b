"""Test document chunking and sequence packing."""

import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, batched, combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsloom.llm import packing
from tests.helpers import as_multiset, frame, records
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    edge_case_rows,
    with_conflicting_columns,
)

VOCABULARY = "word_bpe_49k.json"


def sequence_sizes(packed_rows):
    """Return the length of each sequence, asserting that its chunks have no gaps or overlaps."""
    sequences = defaultdict(list)
    for chunk in packed_rows:
        sequences[chunk["sequence_id"]].append((chunk["offset"], chunk["length"]))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == list(accumulate(lengths, initial=0))[:-1]
    return [sum(length for _, length in spans) for spans in sequences.values()]


@settings(deadline=None)
@given(lengths=st.lists(st.integers(1, 30), max_size=10), capacity=st.integers(0, 80))
def test_subset_sum_solution_is_optimal(lengths, capacity):
    selected = packing.solve_subset_sum(
        sorted(set(lengths)), Counter(lengths), capacity
    )
    subset_sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    assert Counter(selected) <= Counter(lengths) and sum(selected) == max(
        total for total in subset_sums if total <= capacity
    )


def test_plan_fills_sequences_that_greedy_packing_cannot():
    plan = list(packing.plan_sequences({5: 1, 4: 1, 3: 3, 2: 1}, 10))
    assert plan == [(Counter([5, 3, 2]), 1), (Counter([4, 3, 3]), 1)]


def test_plan_for_billions_of_chunks_is_compact_with_minimal_padding():
    rng = random.Random(0)
    sampled_counts = Counter(
        min(int(rng.lognormvariate(5, 1)) + 1, 1024) for _ in range(100_000)
    )
    counts = {
        length: count * 100_003 + length for length, count in sampled_counts.items()
    }
    plan = list(packing.plan_sequences(counts, 1024))
    packed_counts = Counter()
    for combination, repeats in plan:
        packed_counts.update(
            {length: n_chunks * repeats for length, n_chunks in combination.items()}
        )
    assert packed_counts == counts and len(plan) < 3 * 1024
    assert sum(repeats for _, repeats in plan) * 1024 < 1.001 * sum(
        length * count for length, count in counts.items()
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    chunks_df = packing.chunk_documents(
        with_conflicting_columns(
            documents(spark, edge_case_rows()), "pieces", "length"
        ),
        VOCABULARY,
        64,
        1,
    )
    packed_df = packing.pack(
        with_conflicting_columns(chunks_df, "offset", "number", "tie"), 64
    )
    packed_rows = records(packed_df)
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in records(packing.assemble_sequences(packed_df))
    }
    assert max(sequence_sizes(packed_rows)) == 64
    unpacked_chunks = []
    for row in packed_rows:
        ids = sequences[row["sequence_id"]][row["offset"] :][: row["length"]]
        unpacked_chunks.append(
            (row["doc_id"], row["piece"], row["start"], row["ids_crc32"], *ids)
        )
    assert as_multiset(unpacked_chunks) == Counter(
        (
            doc_id,
            chunk_index,
            64 * chunk_index,
            zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            *ids,
        )
        for doc_id, text in edge_case_rows()
        for chunk_index, ids in enumerate(
            batched([*reference_token_ids(VOCABULARY, text), 1], 64)
        )
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, many_partitions):
    lengths = [30 if i % 2 else 1 + i * 7 % 60 for i in range(3000)]
    chunks_df = frame(
        spark,
        "doc_id bigint, piece int, length bigint",
        [(n, 0, size) for n, size in enumerate(lengths)],
    )
    single_partition_df, multi_partition_df = (
        packing.pack(chunks_df.repartition(n_partitions), 100)
        for n_partitions in (1, 5)
    )
    sizes = sequence_sizes(records(single_partition_df))
    assert (
        as_multiset(single_partition_df) == as_multiset(multi_partition_df)
        and max(sizes) == 100
        and sum(sizes) == sum(lengths)
    )


@pytest.mark.parametrize("length", [0, 11, None])
def test_pack_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        packing.pack(
            frame(spark, "doc_id bigint, piece int, length bigint", [(1, 0, length)]),
            10,
        )
