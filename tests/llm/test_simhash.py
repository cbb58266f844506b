"""Tests for SimHash fingerprints, spanning edges and near-duplicate groups against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from newsloom.llm import simhash
from tests.helpers import as_multiset, frame, rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)


def signed(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def find_pairs_within_distance(values, distance):
    bits = np.array(values, np.int64).view(np.uint64)
    return [
        (values[a], values[b])
        for a, b in np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= distance)
        if a < b
    ]


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def test_error_patterns_up_to_three_bits_cover_each_syndrome_once():
    error_patterns = [
        sum(1 << bit for bit in bits)
        for size in range(4)
        for bits in combinations(range(23), size)
    ]
    assert sorted(map(simhash.syndrome, error_patterns)) == list(range(2**11))


@pytest.mark.parametrize(
    "distance, tile_size", [(0, 1000), (2, 1000), (4, 1000), (4, 40), (7, 100_000)]
)
def test_spanning_edges_match_brute_force_components(spark, distance, tile_size):
    rng, values = random.Random(distance), {0, -1}
    for _ in range(500):
        value = rng.getrandbits(64)
        for n_flips in (0, distance, distance + 1):
            values.add(
                signed(
                    value := value
                    ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))
                )
            )
    dense_cluster = (
        sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(300)
    )
    values = sorted(values | set(map(signed, dense_cluster)))
    edges = rows(
        simhash.find_spanning_edges(
            frame(spark, "fingerprint bigint", zip(values)), distance, tile_size
        )
    )
    expected = find_pairs_within_distance(values, distance)
    assert set(reference_components(values, edges).values()) == set(
        reference_components(values, expected).values()
    )


def test_agreement_masks_split_skewed_buckets_without_losing_edges():
    rng, bits = random.Random(0), list(range(41))
    masks = simhash._agreement_masks(bits, 4, crowd=10**7)
    assert min(mask.bit_count() for mask in masks) >= 18
    for _ in range(2000):
        difference = sum(1 << bit for bit in rng.sample(bits, 4))
        assert any(not mask & difference for mask in masks)


def test_groups_match_reference_on_edge_cases_and_sample_corpus(spark, data_root):
    docs = [
        *edge_case_rows(),
        (None, ""),
        (50, "One TWO"),
        (51, "one\ttwo "),
        *enumerate(load_sample_texts(data_root), 100),
    ]
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    values = sorted({value for _, value in fingerprints})
    groups = reference_components(values, find_pairs_within_distance(values, 4))
    with_ids = [(doc_id, value) for doc_id, value in fingerprints if doc_id is not None]
    expected = [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other_value in with_ids
                    if other_value in groups[value]
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]
    df = with_conflicting_columns(documents(spark, docs), "fingerprint", "component_id")
    assert as_multiset(simhash.near_duplicate_groups(df)) == as_multiset(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    base_text = generate_text(1, 3000)
    second_text = generate_text(2, 100)
    third_text = generate_text(3, 100)
    near_duplicates = [(doc_id, f"{base_text} {doc_id}") for doc_id in range(10, 60)]
    docs = [
        *near_duplicates,
        (7, base_text),
        (7, base_text),
        (7, second_text),
        (None, second_text),
        (None, third_text),
        (None, third_text),
        (8, None),
        (9, ""),
    ]
    df = with_conflicting_columns(
        documents(spark, docs), "fingerprint", "component", "_place"
    )
    deduped_df = simhash.drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert as_multiset(deduped_df.select("doc_id", "text")) == as_multiset(
        [(7, base_text), (7, second_text), (None, third_text), (8, None)]
    )


def test_deduplication_keeps_smallest_id_with_skewed_groups(spark, data_root):
    texts = list(load_sample_texts(data_root))
    texts += [f"{generate_text(1, 400)} {i % 40}" for i in range(len(texts))]
    docs = list(zip(random.Random(0).sample(range(-5000, 5000), len(texts)), texts))
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in docs}
    values = sorted(set(fingerprints.values()))
    groups = reference_components(values, find_pairs_within_distance(values, 4))
    min_id_by_group = {
        groups[fingerprints[doc_id]]: doc_id
        for doc_id in sorted(fingerprints, reverse=True)
    }
    deduped_df = simhash.drop_near_duplicates(documents(spark, docs))
    assert as_multiset(deduped_df.select("doc_id")) == as_multiset(
        list(zip(min_id_by_group.values()))
    )


def test_deduplication_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0
