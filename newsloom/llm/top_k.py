"""Exact top-k search by inner product, with MaxScore pruning (Turtle and Flood, 1995).

Each dimension is a term whose postings are the candidates' weights in that dimension. Each task scores
one query block against one candidate shard, a segment at a time. A term's upper bound is its maximum
score contribution within the segment. The lowest-bound terms, whose combined bounds cannot beat the
query's current k-th best score, are non-essential. Only essential postings are traversed; the rest are
probed in descending bound order while a candidate can still reach the top k. Shard results are then merged.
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
    col,
    floor,
    monotonically_increasing_id,
    transform,
    when,
)

from newsloom.functions.expressions import pushdown_barrier
from newsloom.llm.frames import map_buckets
from newsloom.operators.ranking import top_per_group
from newsloom.workspace import write_and_read

_SCORES_PER_BATCH = 2**19
_MAX_SEGMENT_LENGTH = 512
_MAX_SCORE = 2**63 - 1


def quantise(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null where it is null, non-finite or overflows 64 bits."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantise_component)


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_size: int = 16_384,
    shard_size: int = 262_144,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and signed integer ``weights``. Self-matches are excluded, and ties
    go to the smaller id. Shorter vectors are zero-padded. Rows with a null id, vector or component
    are dropped. Scores are clamped to the 64-bit range. Duplicate candidates are ranked separately,
    while queries are deduplicated. Different vectors with the same query id each get their own
    ranking.

    Each task holds about ``block_size`` queries in memory and streams about ``shard_size`` candidates.
    """
    spark = queries.sparkSession
    queries = write_and_read(
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("row_no", monotonically_increasing_id())
    )
    candidates = write_and_read(
        _filter_valid_vectors(candidates).withColumn(
            "row_no", monotonically_increasing_id()
        )
    )
    n_blocks = queries.count() // block_size + 1
    n_shards = max(
        candidates.count() // shard_size + 1,
        spark.sparkContext.defaultParallelism // n_blocks,
    )

    block, shard = (
        f"pmod(xxhash64(row_no), {count})" for count in (n_blocks, n_shards)
    )
    query_buckets = f"explode(sequence({block} * {n_shards}, {block} * {n_shards} + {n_shards - 1})) AS bucket"
    candidate_buckets = (
        f"explode(sequence({shard}, {n_blocks * n_shards - 1}L, {n_shards}L)) AS bucket"
    )
    bucketed = queries.selectExpr("*", "false AS is_candidate", query_buckets).union(
        candidates.selectExpr("*", "true AS is_candidate", candidate_buckets)
    )
    schema = "query_no bigint, query_id bigint, vec_id bigint, score bigint"
    shard_results = map_buckets(
        bucketed, partial(_search_shard, k), schema, "is_candidate", "vec_id"
    )
    top_k = top_per_group(shard_results, ["query_no"], "score DESC, vec_id", k)
    return top_k.selectExpr("query_id", "rank_no AS rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    weights = pushdown_barrier(col("weights").cast("array<bigint>")).alias("weights")
    typed = vectors.select(col("vec_id").cast("bigint"), weights)
    return typed.filter(
        "vec_id IS NOT NULL AND forall(weights, weight -> weight IS NOT NULL)"
    )


def _search_shard(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each query's top k in one shard. Expects query rows first, then candidates in ascending id order."""
    query_batches = []
    for batch in batches:
        query_batches.append(batch.filter(pc.invert(batch["is_candidate"])))
        if len(query_batches[-1]) < len(batch):
            break
    queries = pa.concat_batches(query_batches)
    if not len(queries):
        return
    n_terms = max(pc.max(queries["weights"].value_lengths()).as_py(), 1)
    top_k = MaxScore(
        queries["vec_id"].to_numpy(), _to_matrix(queries["weights"], n_terms), k
    )
    # Start with short segments to raise the pruning thresholds before scoring many candidates.
    size = k
    max_size = max(1, min(_MAX_SEGMENT_LENGTH, _SCORES_PER_BATCH // len(queries)))
    for remaining in chain([batch[len(query_batches[-1]) :]], batches):
        while len(remaining):
            size = min(2 * size, max_size)
            segment = remaining[:size]
            remaining = remaining[size:]
            top_k.offer(
                segment["vec_id"].to_numpy(), _to_matrix(segment["weights"], n_terms).T
            )
    yield queries["row_no"].take(top_k.queries), queries["vec_id"].take(
        top_k.queries
    ), top_k.ids, top_k.scores


def _to_matrix(vectors: pa.Array, n_terms: int) -> np.ndarray:
    """Build a matrix with one row per vector. Terms absent from all queries cannot affect scores and are dropped."""
    vectors = pc.list_slice(vectors, 0, n_terms)
    matrix = np.zeros((len(vectors), n_terms), np.int64)
    matrix[np.arange(n_terms) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


class MaxScore:
    """Running top-k results for a query block, stored in the parallel arrays ``queries``, ``ids`` and ``scores``."""

    def __init__(self, query_ids: np.ndarray, weights: np.ndarray, k: int):
        self._query_ids = query_ids
        self._weights = weights
        self._k = k
        self._largest_sum = np.abs(weights.astype(object)).sum(axis=1).max()
        self._thresholds = np.zeros(len(weights), np.int64)
        self._is_full = np.zeros(len(weights), bool)
        self.queries = self.ids = self.scores = np.empty(0, np.int64)
        self.postings_used = 0

    def offer(self, ids: np.ndarray, postings: np.ndarray) -> None:
        """Score a segment with one row of ``postings`` per term. Ids are ascending, so new candidates lose ties."""
        # Use the fastest dtype that represents every possible sum exactly.
        max_abs_score = self._largest_sum * max(
            int(postings.max()), -int(postings.min())
        )
        max_magnitude = max_abs_score + int(np.abs(self._thresholds).max())
        dtype = (
            np.float64
            if max_magnitude < 2**51
            else np.int64 if max_magnitude < 2**61 else object
        )
        weights, postings, thresholds = (
            arr.astype(dtype) for arr in (self._weights, postings, self._thresholds)
        )
        thresholds[~self._is_full] = -max_abs_score - 1

        bounds = np.maximum(
            np.maximum(weights * postings.max(axis=1), weights * postings.min(axis=1)),
            0,
        )
        term_order = np.argsort(bounds, axis=1)
        bound_sums = np.cumulative_sum(
            np.take_along_axis(bounds, term_order, axis=1), axis=1, include_initial=True
        )
        n_nonessential = (bound_sums[:, 1:] <= thresholds[:, None]).sum(axis=1)
        essential = np.empty(bounds.shape, bool)
        np.put_along_axis(
            essential,
            term_order,
            np.arange(len(postings)) >= n_nonessential[:, None],
            axis=1,
        )

        partial_scores = np.zeros((len(weights), len(ids)), dtype)
        for term, term_postings in enumerate(np.ascontiguousarray(postings)):
            term_queries = np.flatnonzero(essential[:, term] & (weights[:, term] != 0))
            partial_scores[term_queries] += (
                weights[term_queries, term, None] * term_postings
            )
        partial_thresholds = (
            thresholds - bound_sums[np.arange(len(weights)), n_nonessential]
        )
        query, row = np.nonzero(
            (partial_scores > partial_thresholds[:, None])
            & (ids != self._query_ids[:, None])
        )
        scores, n_remaining = partial_scores[query, row], n_nonessential[query]
        self.postings_used += int(essential.sum()) * len(ids)
        while len(pending := np.flatnonzero(n_remaining)):
            n_remaining[pending] -= 1
            term = term_order[query[pending], n_remaining[pending]]
            scores[pending] += (
                weights[query[pending], term] * postings[term, row[pending]]
            )
            self.postings_used += len(pending)
            competitive = scores + bound_sums[query, n_remaining] > thresholds[query]
            query, row, scores, n_remaining = (
                arr[competitive] for arr in (query, row, scores, n_remaining)
            )
        if len(query):
            self._admit(
                query, ids[row], scores.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
            )

    def _admit(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge new candidates into the top-k results and update the affected queries' thresholds."""
        current = (self.queries, self.ids, self.scores)
        affected = np.isin(self.queries, queries, kind="table")
        queries, ids, scores = (
            np.append(old[affected], new)
            for old, new in zip(current, (queries, ids, scores))
        )
        order = np.lexsort((ids, -scores, queries))
        rank = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
        top_k = order[rank < self._k]
        kth = order[rank == self._k - 1]
        self._thresholds[queries[kth]], self._is_full[queries[kth]] = scores[kth], True
        self.queries, self.ids, self.scores = (
            np.append(old[~affected], new[top_k])
            for old, new in zip(current, (queries, ids, scores))
        )
