"""Tests comparing the generic operators with brute-force results on random data with skewed keys."""

import random
import time
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pytest

from newsloom.operators.graph import communities, connected_components, pagerank
from newsloom.operators.joins import LookupTable, join_skewed, join_with_nulls
from newsloom.operators.neighbours import find_recent_neighbours
from newsloom.operators.pairs import count_co_occurrences
from newsloom.operators.partitioning import range_bucket
from newsloom.operators.ranking import first_per_unseen_key, number_rows
from newsloom.workspace import setting
from tests.helpers import as_multiset, frame, rows, measure_shuffle_bytes


def test_rows_are_numbered_across_partitions(spark, many_partitions):
    names = [None, "", *sorted(f"name {i}" for i in range(500)), "～", "\U0001f680"]
    input_rows = [(series, name) for series in (0, 2) for name in names]
    unordered_df = frame(
        spark,
        "series int, name string",
        random.Random(0).sample(input_rows, len(input_rows)),
    )
    numbered_df = number_rows(unordered_df, ["name"], series="series")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert as_multiset(numbered_df) == as_multiset(
        [(series, name, names.index(name) + 1) for series, name in input_rows]
    )
    assert number_rows(unordered_df.limit(0), ["name"]).count() == 0


def test_key_matching_is_null_safe(spark):
    left_df = frame(spark, "id bigint, seq int", [(None, 1), (1, 3), (1, 2), (2, 4)])
    right_df = frame(spark, "id bigint", [(None,), (2,), (9,)])
    assert rows(first_per_unseen_key(left_df, right_df, "seq")) == [(1, 2)]
    assert as_multiset(join_with_nulls(left_df, right_df, ["id"])) == as_multiset(
        [(None, 1), (2, 4)]
    )


def test_range_buckets_are_ordered_and_balanced(spark):
    ids_df = spark.range(2**60, 2**60 + 900)
    buckets = [
        bucket
        for (bucket,) in rows(
            ids_df.select(range_bucket(ids_df, "id - shiftleft(1L, 60)", 3))
        )
    ]
    assert buckets == sorted(buckets) and all(
        290 <= size <= 310 for size in Counter(buckets).values()
    )


def test_lookup_table_size_is_measured_in_bytes(spark):
    assert LookupTable(
        frame(spark, "word string", [("a",), (None,)]), limit=1_000
    ).is_small
    assert not LookupTable(
        frame(spark, "word string", [("a" * 1_000,)]), limit=1_000
    ).is_small
    assert not LookupTable(
        spark.range(10**12).selectExpr("'' AS word"), limit=1_000
    ).is_small


def test_co_occurrence_counts_are_exact_across_tiles(spark):
    rng = random.Random(1)
    member_lists = [rng.choices(range(30), k=rng.randrange(25)) for _ in range(40)] + [
        [1, 2, 3]
    ] * 50
    expected = Counter(
        pair
        for members in member_lists
        for pair in combinations(sorted(set(members)), 2)
    )
    members_df = frame(
        spark, "members array<int>", [(members,) for members in [*member_lists, None]]
    )
    result = count_co_occurrences(members_df, "members", tile_size=4)
    assert {(a, b): weight for a, b, weight in rows(result)} == expected


def test_pagerank_redistributes_dangling_node_scores(spark, monkeypatch):
    monkeypatch.setattr("newsloom.operators.graph._NODES_PER_POOL", 5)
    rng, nodes = random.Random(2), range(0, 36, 3)
    edges = [
        (source, target, rng.randint(1, 5))
        for source in nodes[:7]
        for target in rng.sample(nodes[1:-1], 3)
    ]
    out_weights = {
        source: sum(w for s, _, w in edges if s == source) for source, _, _ in edges
    }
    scores = dict.fromkeys(nodes, 1 / 12)
    for _ in range(4):
        dangling_share = (
            sum(score for node, score in scores.items() if node not in out_weights) / 12
        )
        contributions = {
            node: sum(scores[s] * w / out_weights[s] for s, t, w in edges if t == node)
            for node in nodes
        }
        scores = {
            node: 0.15 / 12 + 0.85 * (contributions[node] + dangling_share)
            for node in nodes
        }
    edges_df = frame(spark, "source bigint, target bigint, weight bigint", edges)
    result = pagerank(spark.range(0, 36, 3).toDF("node"), edges_df, iterations=4)
    assert dict(rows(result)) == pytest.approx(scores, rel=1e-12)


def test_connected_components_handles_long_chains_and_hubs(spark, many_partitions):
    chain = range(300)
    star = range(1_000, 1_200)
    pair = range(2_000, 2_002)
    self_loop = (7_000, 7_000)
    edges = [
        *zip(chain, chain[1:]),
        *((star[-1], spoke) for spoke in star),
        tuple(pair),
        tuple(pair)[::-1],
        self_loop,
    ]
    component_ids = dict(
        rows(connected_components(frame(spark, "a bigint, b bigint", edges)))
    )
    assert set(component_ids) == {*chain, *star, *pair}
    for nodes in (chain, star, pair):
        assert {component_ids[node] for node in nodes} == {
            component_ids[nodes[0]]
        } and component_ids[nodes[0]] in nodes


def test_communities_separate_cliques_at_bridge_edges(spark):
    cliques = [range(start, start + 6) for start in (0, 10, 20)]
    edges = [(a, b, 3) for clique in cliques for a, b in combinations(clique, 2)] + [
        (0, 10, 1),
        (11, 20, 1),
    ]
    community_ids = dict(
        rows(communities(frame(spark, "a bigint, b bigint, weight bigint", edges)))
    )
    assert [len({community_ids[node] for node in clique}) for clique in cliques] == [
        1,
        1,
        1,
    ]
    assert len(set(community_ids.values())) == 3


def test_communities_merge_while_modularity_improves(spark):
    edges = [(node, (node + 1) % 64, 1) for node in range(64)]
    community_ids = dict(
        rows(communities(frame(spark, "a bigint, b bigint, weight bigint", edges)))
    )
    internal_edge_fraction = (
        sum(community_ids[a] == community_ids[b] for a, b, _ in edges) / 64
    )
    # The optimal partition of this ring (eight arcs) has a modularity of 0.75.
    assert (
        internal_edge_fraction
        - sum((size / 64) ** 2 for size in Counter(community_ids.values()).values())
        > 0.7
    )


def assert_neighbours_are_exact(spark, sets, lookback_micros, **options):
    expected = []
    for key, timestamp, members in sets:
        candidates = [
            (
                -len(members & other_members) / len(members | other_members),
                other_key,
                len(members & other_members),
            )
            for other_key, other_timestamp, other_members in sets
            if 0 < timestamp - other_timestamp <= lookback_micros
            and len(members & other_members) >= 2
        ]
        expected += [
            (key, other_key, n, -score, rank)
            for rank, (score, other_key, n) in enumerate(sorted(candidates)[:3], 1)
        ]
    sets_df = frame(
        spark,
        "key bigint, clock bigint, members array<bigint>",
        [(k, ts, list(members)) for k, ts, members in sets],
    )
    assert as_multiset(
        find_recent_neighbours(
            sets_df, timedelta(microseconds=lookback_micros), 3, **options
        )
    ) == as_multiset(expected)


def test_recent_neighbours_are_exact_on_skewed_data(spark):
    rng = random.Random(3)
    population = [-64, 0, 1, 2, 32, 64, *range(100, 130)]
    weights = [30] * 6 + [1] * 30
    sampled_sets = [
        set(rng.choices(population, weights, k=rng.randint(1, 6))) for _ in range(300)
    ]
    sets = [
        (key, rng.randrange(-25, 25), members)
        for key, members in enumerate(sampled_sets)
    ]
    sets += [
        (key, rng.choice([0, 0, 3, 10]), {0, 1, *range(200, 220)})
        for key in range(300, 450)
    ]
    assert_neighbours_are_exact(spark, sets, 10)


def test_neighbour_search_handles_large_near_duplicate_sets_within_time_limit(spark):
    rng = random.Random(4)
    start_time = time.monotonic()
    sets = [
        (key, rng.randrange(-5_000, 50_000), set(rng.sample(range(30), 29)))
        for key in range(1_000)
    ]
    assert_neighbours_are_exact(spark, sets, 50_000)
    assert time.monotonic() - start_time < 60


@pytest.mark.parametrize("crowd", [0, 3, 1_000])
def test_neighbours_are_independent_of_skew_threshold(spark, monkeypatch, crowd):
    monkeypatch.setattr("newsloom.operators.neighbours._TAILS_PER_BLOCK", 7)
    rng = random.Random(5)
    population = [-(2**63), -64, -1, 0, 1, 63, 64, 2**63 - 1]
    sampled_sets = [
        set(rng.choices(population, range(1, 9), k=rng.randint(1, 5)))
        for _ in range(400)
    ] + [{1, 2, 3}] * 40
    sets = [
        (key, rng.randrange(-15, 15), members)
        for key, members in enumerate(sampled_sets)
    ]
    assert_neighbours_are_exact(spark, [*sets, (-1, -21, {1, 2, 3})], 10, crowd=crowd)


def test_neighbour_search_shuffle_size_is_bounded_without_skew(spark):
    rng = random.Random(6)
    population = [rng.getrandbits(63) for _ in range(60)]
    sets = [
        (key, rng.randrange(10_000), rng.sample(population, 4)) for key in range(5_000)
    ]
    sets_df = frame(spark, "key bigint, clock bigint, members array<bigint>", sets)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        shuffle_bytes = measure_shuffle_bytes(
            spark,
            lambda: rows(
                find_recent_neighbours(sets_df, timedelta(microseconds=1_000), 3)
            ),
        )
    assert 0 < shuffle_bytes < 1_000 * len(sets)


def test_skewed_join_keeps_hot_key_spread_across_partitions(spark, many_partitions):
    skewed_df = spark.range(3000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 7, nullif(id % 100, 1)) AS key", "id"
    )
    lookup_df = (
        skewed_df.filter("key != 2")
        .groupBy("key")
        .count()
        .selectExpr("*", "-key AS label")
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        joined_rows = rows(
            join_skewed(skewed_df, lookup_df, "key", "count", n_keys=3).selectExpr(
                "*", "spark_partition_id()"
            )
        )
    assert as_multiset([row[:3] for row in joined_rows]) == as_multiset(
        skewed_df.join(lookup_df.drop("count"), "key")
    )
    assert (
        len({partition_id for key, _, _, partition_id in joined_rows if key == 7}) == 6
    )
