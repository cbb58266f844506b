"""Tests for MaxScore top-k search against brute-force pairwise scoring."""

import random

import numpy as np
import pytest

from newsloom.llm import top_k
from tests.helpers import as_multiset, frame, rows
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, weights array<bigint>"


def top_k_brute_force(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return as_multiset(results)


@pytest.mark.parametrize(
    "values",
    [(-1, 0, 1), (0, 0, 0, 0, 3, 9), range(-500, 500), range(-(10**9), 10**9)],
    ids=str,
)
def test_search_matches_brute_force_across_blocks_and_shards(spark, values):
    rng = random.Random(0)
    vectors = [
        (vec_id, rng.choices(values, k=rng.choice([8, 8, 8, 5, 0])))
        for vec_id in rng.sample(range(9000), 900)
    ]
    vectors += [(vec_id, vectors[0][1]) for vec_id in range(-300, 0)]
    queries = vectors[::25]
    result_df = top_k.search(
        frame(spark, VECTOR_SCHEMA, queries),
        frame(spark, VECTOR_SCHEMA, vectors),
        7,
        block_size=20,
        shard_size=400,
    )
    assert as_multiset(result_df) == top_k_brute_force(queries, vectors, 7)


def test_search_handles_negative_scores_duplicates_and_invalid_rows(spark):
    valid_rows = [(1, [5, 5]), (2, [-1, -2]), (2, [-1, -2]), (3, [-3, 0]), (1, [0, 1])]
    invalid_rows = [(None, [9, 9]), (4, None), (5, [9, None])]
    df = with_conflicting_columns(
        frame(spark, VECTOR_SCHEMA, valid_rows + invalid_rows),
        "score",
        "row_no",
        "rank",
    )
    distinct_rows = [valid_rows[0], *valid_rows[2:]]
    assert as_multiset(top_k.search(df, df, 10)) == top_k_brute_force(
        distinct_rows, valid_rows, 10
    )
    assert (
        top_k.search(df, df.limit(0), 10).count()
        == top_k.search(df.limit(0), df, 10).count()
        == 0
    )


def test_large_scores_are_exact_and_clamped_on_int64_overflow(spark):
    queries_df = frame(spark, VECTOR_SCHEMA, [(0, [2**28, 1])])
    large_vectors = [(1, [2**28, 0]), (2, [2**28, 1])]
    for overflow_vectors, clamped_scores in [
        ([], []),
        ([(3, [2**62, 0]), (4, [-(2**63), 0])], [(3, 2**63 - 1), (4, 1 - 2**63)]),
    ]:
        result_df = top_k.search(
            queries_df,
            frame(spark, VECTOR_SCHEMA, large_vectors + overflow_vectors),
            10,
        )
        assert sorted(rows(result_df.select("vec_id", "score"))) == [
            (1, 2**56),
            (2, 2**56 + 1),
            *clamped_scores,
        ]


def test_quantise_rounds_down_and_returns_null_for_invalid_values(spark):
    df = frame(
        spark,
        "x array<float>",
        [([0.5, -0.0001, None, float("nan"), float("inf"), 1e30],), (None,)],
    )
    assert rows(df.select(top_k.quantise("x", 1024))) == [
        ([512, -1, None, None, None, None],),
        (None,),
    ]


def test_max_score_prunes_most_postings_of_low_weight_terms():
    rng = np.random.default_rng(0)
    postings = rng.integers(0, 100, (32, 20_000))
    weights = (1000 / np.arange(1, 33) ** 2).astype(np.int64)[None] + 1
    scorer = top_k.MaxScore(np.array([-1]), weights, 10)
    for start in range(0, 20_000, 500):
        scorer.offer(np.arange(start, start + 500), postings[:, start : start + 500])
    assert sorted(scorer.scores) == sorted((weights @ postings)[0])[-10:]
    assert scorer.postings_used < postings.size / 4
