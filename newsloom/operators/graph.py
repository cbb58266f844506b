"""PageRank, connected components and community detection using iterative joins and aggregations."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, count
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, pmod, sequence

from newsloom.operators.pairs import to_bidirectional_edges
from newsloom.workspace import checkpoint, write_and_read

_ITERATIONS_PER_CHECKPOINT = 10
_NODES_PER_POOL = 1_000_000
_BATCHES_PER_CHUNK = 200


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` with a fixed number of power iterations, starting from 1/N.

    Node ids are non-negative numbers. Each node distributes its score over its outgoing edges (``source``,
    ``target``, ``weight``) in proportion to their weights; dangling nodes distribute theirs uniformly to
    all nodes. Both inputs are read several times and should be materialized.

    Iterations between checkpoints reuse one shuffle of the edges; each only shuffles its partial sums.
    """
    n_nodes = max(nodes.count(), 1)
    materialized = write_and_read(_build_transitions(nodes, edges, n_nodes))
    # The optimizer would add this filter to all iterations but the last, which then could not reuse the shuffle.
    transitions = materialized.filter("target IS NOT NULL")
    scores = transitions.selectExpr(
        "target AS source", f"{1 / n_nodes}D AS score"
    ).distinct()
    group_key = expr("target AS source")
    new_score = expr(
        f"{(1 - damping) / n_nodes}D + {damping}D * sum(share * score) AS score"
    )
    for iteration in range(1, iterations + 1):
        scores = (
            transitions.join(scores.hint("shuffle_hash"), "source")
            .groupBy(group_key)
            .agg(new_score)
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
    return scores.filter(col("source") >= 0).withColumnRenamed("source", "node")


def _build_transitions(nodes: DataFrame, edges: DataFrame, n_nodes: int) -> DataFrame:
    """Build the transition matrix: the ``share`` of its score that each ``source`` passes to each ``target``.

    Dangling nodes (no outgoing edges) are represented by *pools*: virtual nodes with negative ids whose
    score always equals the mean dangling-node score. This expresses uniform redistribution as ordinary
    edges and avoids a global aggregation in every iteration. Each pool serves a bounded
    number of nodes.
    """
    out_weights = write_and_read(
        edges.groupBy("source").agg(F.sum("weight").alias("total"))
    )
    n_dangling = n_nodes - out_weights.count()
    n_pools = n_nodes // _NODES_PER_POOL + 1
    transitions = edges.join(out_weights, "source").selectExpr(
        "source", "target", "weight / total AS share"
    )

    to_dangling = transitions.join(
        out_weights.select(col("source").alias("target")), "target", "left_anti"
    )
    pool_ids = explode(sequence(lit(-n_pools), lit(-1)))
    to_pools = to_dangling.select("source", pool_ids, col("share") / max(n_dangling, 1))

    targets = nodes.select("node").union(
        nodes.sparkSession.range(-n_pools, 0, numPartitions=1)
    )
    from_pools = targets.select(
        pmod("node", lit(n_pools)) - n_pools, "node", lit(n_dangling / n_nodes)
    )
    return transitions.union(to_pools).union(from_pools)


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` (a representative node) to every ``node`` with an edge (``a``, ``b``) to another node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node gets a pseudorandom hash
    and merges into the lowest-hash node reachable within a partition, then the edges are relabelled with
    those representatives. The graph shrinks by a constant factor per iteration, so long chains take a
    logarithmic number of steps, and a high-degree node's edges stay spread across all partitions.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    levels = []
    for level in count():
        edges = write_and_read(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if edges.isEmpty():
            return _resolve_roots(levels or [edges]).toDF("node", "component")
        hashed_edges = edges.selectExpr(
            "a",
            "b",
            f"xxhash64(a, {level}) AS draw_a",
            f"xxhash64(b, {level}) AS draw_b",
        )
        local_roots = hashed_edges.mapInArrow(
            _find_local_roots, f"node {node_type}, leader {node_type}, draw bigint"
        )
        levels.append(
            write_and_read(
                local_roots.groupBy("node").agg(expr("min_by(leader, draw) AS leader"))
            )
        )
        edges = _relabel_edges(edges, levels[-1])


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to its lowest-hash connected node within a bounded chunk of edges, using vectorised union-find."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        endpoints = pa.concat_arrays(
            [batch[column] for column in ("a", "b") for batch in chunk]
        ).dictionary_encode()
        node_indices = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[node_indices] = np.concatenate(
            [batch[column] for column in ("draw_a", "draw_b") for batch in chunk]
        )
        hash_order = np.argsort(hashes)
        a, b = np.argsort(hash_order)[node_indices].reshape(2, -1)
        root = np.arange(len(hash_order))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        nodes = endpoints.dictionary.take(hash_order)
        yield pa.record_batch(
            {
                "node": nodes,
                "leader": nodes.take(root),
                "draw": hashes[hash_order][root],
            }
        )


def communities(edges: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Assign a ``community`` to every ``node`` in a materialized edge DataFrame (``a``, ``b``, ``weight``).

    Uses a parallel variant of the Louvain method (Blondel et al., 2008). In each iteration, all nodes move
    simultaneously to the neighbouring community with the highest modularity gain. Once an iteration gains
    at most ``tolerance``, each community is collapsed into one node of the next level. The algorithm stops
    when a whole level gains at most ``tolerance``.
    """
    total_weight = 2.0 * (edges.agg(F.sum("weight")).first()[0] or 1)
    levels = []
    while True:
        membership, gain = _optimize_level(
            to_bidirectional_edges(edges), total_weight, tolerance
        )
        levels.append(membership.select("node", "community"))
        if gain <= tolerance:
            return _resolve_roots(levels).toDF("node", "community")
        edges = write_and_read(
            _relabel_edges(edges, levels[-1])
            .groupBy("a", "b")
            .agg(F.sum("weight").alias("weight"))
        )


def _optimize_level(
    edges: DataFrame, total_weight: float, tolerance: float
) -> tuple[DataFrame, float]:
    """Run local moves from singleton communities and return the best membership and its modularity gain."""
    strengths = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    membership = write_and_read(strengths.withColumn("community", col("node")))
    history = []
    while True:
        reassigned = write_and_read(
            _reassign_communities(edges, membership, total_weight)
        )
        modularity, n_moved = reassigned.selectExpr(
            f"coalesce(sum(home_gain), 0) / {total_weight}D", "count_if(moves)"
        ).first()
        history.append((modularity, membership))
        if not n_moved or len(history) > 1 and modularity - history[-2][0] <= tolerance:
            best_modularity, best_membership = max(history, key=itemgetter(0))
            return best_membership, best_modularity - history[0][0]
        membership = reassigned.select(membership.columns)


def _reassign_communities(
    edges: DataFrame, membership: DataFrame, total_weight: float
) -> DataFrame:
    """Move each node to its best community, allowing only moves to larger ones so that two nodes cannot swap.

    ``home_gain`` is the node's modularity contribution before the move, excluding its self-loop.
    """
    volumes = membership.groupBy("community").agg(F.sum("strength").alias("volume"))
    neighbours = edges.filter("source != target").join(
        membership.withColumnRenamed("node", "target"), "target"
    )
    current_communities = membership.selectExpr("node", "community", "0 AS weight")
    community_edges = current_communities.union(
        neighbours.select("source", "community", "weight")
    )
    community_weights = community_edges.groupBy("node", "community").agg(
        expr("sum(weight) AS weight")
    )
    candidates = community_weights.join(volumes, "community").join(
        membership.withColumnRenamed("community", "home"), "node"
    )

    gain = f"weight - strength / {total_weight}D * (volume - if(community = home, strength, 0))"
    # Break ties by hash. With ties broken by id, all nodes in a chain would move the same way and never merge.
    sort_key = "struct(volume, xxhash64(community) AS draw, community)"
    best = f"max_by({sort_key}, struct({gain}, community = home, {sort_key}))"
    current = f"max(if(community = home, {sort_key}, NULL))"
    return candidates.groupBy("node", "strength").agg(
        expr(f"greatest({best}, {current}).community AS community"),
        expr(f"{best} > {current} AS moves"),
        expr(
            f"max(if(community = home, weight - strength / {total_weight}D * volume, NULL)) AS home_gain"
        ),
    )


def _relabel_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    """Replace both endpoints of every edge with their representative nodes."""
    for column in ("a", "b"):
        edges = (
            edges.join(node_mapping.toDF(column, "leader"), column)
            .withColumn(column, col("leader"))
            .drop("leader")
        )
    return edges


def _resolve_roots(levels: list[DataFrame]) -> DataFrame:
    """Map each first-level node to its final representative. Later levels are smaller, so they are joined first."""
    result = levels[-1]
    for node_mapping in reversed(levels[:-1]):
        joined = node_mapping.toDF("node", "leader").join(
            result.toDF("leader", "last"), "leader", "left"
        )
        result = joined.select("node", coalesce("last", "leader"))
    return result
