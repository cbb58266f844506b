"""Exact top-k similarity search over recent sets, without comparing all sets that share a member.

Members are sorted by ascending frequency. If the rarest member that two sets share is m, their
similarity depends only on their sizes and their suffixes (``tail``) starting at m. So within a time
bucket (``frame``), all sets with the same size and suffix form one equivalence class, and a set is
compared with classes. A rare member has few classes because few sets contain it, and a common one
because few suffixes can start with it. A set of n members is in n - 1 classes, and only the lowest
keys within the look-back window are fetched from each of its best-matching classes.

That lookup takes several shuffles, which is only worthwhile for *hot* classes. The sets of all other
classes are compared pairwise, again only with the sets that share the first member of a suffix.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    expr,
    size,
    struct,
    xxhash64,
)

from newsloom.functions.expressions import pushdown_barrier
from newsloom.functions.times import floor_div, to_micros
from newsloom.operators.ranking import top_per_group
from newsloom.workspace import write_and_read

_SLOTS_PER_TIME_BUCKET = 4_096
_TAILS_PER_BLOCK = 1_024
_CLASS_KEY = ["frame", "class"]


def find_recent_neighbours(
    sets: DataFrame, look_back: timedelta, n_neighbours: int, crowd: int = 32
) -> DataFrame:
    """Return each set's top ``neighbour`` keys by Jaccard similarity, then by key, with a 1-based ``rank_no``.

    ``sets`` is a materialized DataFrame with a unique ``key``, a ``clock`` time in microseconds and an
    array of distinct 64-bit ``members``. A neighbour is strictly earlier, by at most ``look_back``, and
    shares at least two members. A (size, suffix) pair is hot if several sets in one time bucket share it,
    with more than ``crowd`` members to compare in total. This threshold affects cost, not results.
    """
    window_micros = to_micros(look_back)
    sorted_sets = write_and_read(
        _sort_members_by_frequency(sets.filter("size(members) > 1"))
    )
    suffixes = _explode_suffixes(sorted_sets, window_micros)
    # The hot and pairwise paths are both exact, so a hash collision only changes which path a class takes.
    hot_flags = suffixes.groupBy("frame", "hash").agg(
        expr(f"count(*) > 1 AND sum(size(tail) - 1) > {crowd} AS crowded")
    )
    hot_hashes = write_and_read(hot_flags.filter("crowded").select("hash").distinct())
    digest = expr("unhex(sha2(size || string(tail), 224))")
    hot_suffixes = write_and_read(
        suffixes.join(hot_hashes, "hash", "left_semi")
        .withColumn("class", digest)
        .drop("hash")
    )

    # Deduplicate identical sets with the same timestamp so that they share one lookup.
    full_sets = hot_suffixes.filter("size(tail) = size")
    unique_sets = write_and_read(
        full_sets.groupBy(*_CLASS_KEY, "clock").agg(F.min("key").alias("key"))
    )
    # A set with enough earlier duplicates cannot find better matches, so it skips the wider search.
    skipped_keys = full_sets.select("key").join(
        top_per_group(unique_sets, _CLASS_KEY, "clock", n_neighbours),
        "key",
        "left_anti",
    )
    probes = _explode_suffixes(
        write_and_read(sorted_sets.join(skipped_keys, "key", "left_anti")),
        window_micros,
    )
    candidate_classes = _select_candidate_classes(
        probes, hot_suffixes, window_micros, n_neighbours
    )
    queries = write_and_read(
        candidate_classes.union(
            _expand_to_time_buckets(unique_sets).select(candidate_classes.columns)
        )
    )

    query_sets = sets.select("key", "members")
    neighbour_sets = sets.selectExpr("key AS neighbour", "members AS others")
    hot_pairs = (
        _lowest_keys_in_window(queries, hot_suffixes, window_micros, n_neighbours)
        .join(query_sets, "key")
        .join(neighbour_sets, "neighbour")
        .withColumn("n_shared", size(array_intersect("members", "others")))
        .selectExpr(
            "key", "neighbour", "n_shared", "size(members) + size(others) AS sizes"
        )
    )
    cold_pairs = _top_sets_per_block(
        probes,
        suffixes.join(hot_hashes, "hash", "left_anti"),
        window_micros,
        n_neighbours,
    )
    # A pair can match on several members. The rarest one gives the full overlap, which is the maximum.
    pairs = (
        hot_pairs.unionByName(cold_pairs)
        .repartition("key")
        .groupBy("key", "neighbour", "sizes")
    )
    scored = pairs.agg(F.max("n_shared").alias("n_shared")).selectExpr(
        "*", "n_shared / (sizes - n_shared) AS jaccard"
    )
    top_matches = write_and_read(
        top_per_group(
            scored.drop("sizes"), ["key"], "jaccard DESC, neighbour", n_neighbours
        )
    )
    duplicates = unique_sets.join(
        full_sets.withColumnRenamed("key", "copy"), [*_CLASS_KEY, "clock"]
    ).filter("copy != key")
    duplicate_matches = top_matches.join(
        write_and_read(duplicates.select("key", "copy")), "key"
    ).withColumn("key", col("copy"))
    return top_matches.union(duplicate_matches.select(top_matches.columns))


def _sort_members_by_frequency(sets: DataFrame) -> DataFrame:
    """Sort each set's ``members`` by ascending frequency across all sets."""
    exploded = sets.selectExpr("key", "clock", "explode(members) AS member")
    with_counts = exploded.join(
        write_and_read(exploded.groupBy("member").count()), "member"
    )
    members = expr("sort_array(collect_list(struct(count, member))).member AS members")
    return with_counts.groupBy("key", "clock").agg(members)


def _explode_suffixes(sorted_sets: DataFrame, window_micros: int) -> DataFrame:
    """Return one row per set and suffix of two or more members, with a ``hash`` of the set size and suffix."""
    starts = sorted_sets.selectExpr(
        "*", "size(members) AS size", "explode(sequence(1, size(members) - 1)) AS start"
    )
    suffixes = starts.select(
        "key", "clock", "size", expr("slice(members, start, size) AS tail")
    )
    return suffixes.withColumns(
        {
            "frame": floor_div("clock", window_micros),
            "member": col("tail")[0],
            "hash": xxhash64("size", "tail"),
        }
    )


def _top_sets_per_block(
    probes: DataFrame, suffixes: DataFrame, window_micros: int, n_neighbours: int
) -> DataFrame:
    """For each probe suffix, return the top in-window sets from each block of suffixes with the same first member.

    A block is one row, and its top sets are selected within that row, so discarded pairs are never
    materialized. Each member after the first sets a bit in the 64-bit mask ``bits``, which prunes
    most pairs cheaply.
    """
    columns = [
        "frame",
        "member",
        "key",
        "clock",
        "size",
        "slice(tail, 2, size) AS rest",
    ]
    bitmask = expr(
        "aggregate(rest, 0L, (bits, each) -> bits | shiftleft(1L, int(each & 63)))"
    )
    block_id = expr(
        f"(row_number() OVER (PARTITION BY frame, member ORDER BY clock, key) - 1) DIV {_TAILS_PER_BLOCK}"
    )
    candidates = (
        suffixes.selectExpr(*columns)
        .withColumn("block", block_id)
        .withColumn("bits", bitmask)
    )
    blocks = candidates.groupBy("frame", "member", "block").agg(
        collect_list(struct("key", "clock", "size", "rest", "bits")).alias("offers")
    )

    in_window = f"filter(offers, it -> it.bits & bits != 0 AND it.clock < clock AND it.clock >= clock - {window_micros})"
    # array_intersect builds hash sets, which is only worthwhile for long suffixes.
    intersection = "if(size(rest) < 8, filter(rest, each -> array_contains(it.rest, each)), array_intersect(rest, it.rest))"
    counts = f"size({intersection}) + 1 AS n_shared, size + it.size AS sizes"
    matches = f"filter(transform({in_window}, it -> struct(it.key AS neighbour, {counts})), it -> it.n_shared >= 2)"
    sort_fields = (
        "-it.n_shared / (it.sizes - it.n_shared) AS place, it.neighbour AS neighbour"
    )
    ranked = f"sort_array(transform({matches}, it -> struct({sort_fields}, it.n_shared AS n_shared, it.sizes AS sizes)))"
    return (
        _expand_to_time_buckets(probes.selectExpr(*columns).withColumn("bits", bitmask))
        .join(write_and_read(blocks.drop("block")), ["frame", "member"])
        .selectExpr("key", f"inline(slice({ranked}, 1, {n_neighbours}))")
        .drop("place")
    )


def _expand_to_time_buckets(probes: DataFrame) -> DataFrame:
    """Emit each probe for its own time bucket and the previous one.

    Buckets are as long as the look-back window, so every neighbour falls in one of the two.
    """
    other_columns = probes.drop("frame").columns
    return probes.selectExpr(
        *other_columns, "stack(2, frame, true, frame - 1, false) AS (frame, same_frame)"
    )


def _select_candidate_classes(
    probes: DataFrame, suffixes: DataFrame, window_micros: int, n_neighbours: int
) -> DataFrame:
    """For each probe suffix, select the classes with the same first member that may contain its top neighbours.

    Classes entirely within the look-back window break ties by their lowest key. For classes only partly
    within it, the lowest eligible key is not yet known, so they are ranked separately and all ties are kept.
    """
    aggregations = [
        "first(size) AS its_size",
        "first(tail) AS its_tail",
        "min(key) AS lowest_key",
    ]
    aggregations += ["min(clock) AS earliest", "max(clock) AS latest"]
    classes = write_and_read(
        suffixes.groupBy(*_CLASS_KEY, "member").agg(*map(expr, aggregations))
    )
    order_by = (
        "n_shared / (size + its_size - n_shared) DESC, if(all_timely, lowest_key, 0)"
    )
    first_members = write_and_read(classes.select("member").distinct())
    return (
        _expand_to_time_buckets(probes.join(first_members, "member", "left_semi"))
        .join(classes, ["frame", "member"])
        .filter(f"earliest < clock AND latest >= clock - {window_micros}")
        .withColumn(
            "all_timely",
            expr(f"latest < clock AND earliest >= clock - {window_micros}"),
        )
        .withColumn(
            "n_shared", pushdown_barrier(size(array_intersect("tail", "its_tail")))
        )
        .filter("n_shared >= 2")
        .withColumn(
            "place",
            expr(
                f"rank() OVER (PARTITION BY key, member, all_timely ORDER BY {order_by})"
            ),
        )
        .filter(f"place <= {n_neighbours}")
        .select("key", "clock", *_CLASS_KEY, "same_frame")
    )


def _lowest_keys_in_window(
    queries: DataFrame, suffixes: DataFrame, window_micros: int, n_neighbours: int
) -> DataFrame:
    """For each query ``key`` and class, return at least the lowest in-window keys, as ``neighbour``.

    These are either earlier in the query's own time bucket or late enough in the previous one. Negating
    time for the previous bucket turns both cases into a lookup of all rows with a lower ``tick``. The
    lookup runs within a short time slot and across the lowest keys of earlier slots, so no task sorts
    all the sets of a class.
    """
    group_keys = [*_CLASS_KEY, "same_frame"]
    slot = floor_div("tick", window_micros // _SLOTS_PER_TIME_BUCKET + 1)
    queried_suffixes = suffixes.join(queries.select(group_keys).distinct(), _CLASS_KEY)
    candidates = queried_suffixes.selectExpr(
        *group_keys, "if(same_frame, clock, -clock) AS tick", "key AS offer"
    ).withColumn("slot", slot)
    cutoff = expr(f"if(same_frame, clock, {window_micros + 1} - clock)")
    queries = queries.withColumn("tick", cutoff).withColumn("slot", slot)
    same_slot_matches = _lowest_preceding_candidates(
        candidates, queries, [*group_keys, "slot"], "tick", n_neighbours
    )
    return same_slot_matches.union(
        _lowest_preceding_candidates(
            candidates, queries, group_keys, "slot", n_neighbours
        )
    ).distinct()


def _lowest_preceding_candidates(
    candidates: DataFrame,
    queries: DataFrame,
    group_keys: Sequence[str],
    time_column: str,
    limit: int,
) -> DataFrame:
    """For each query, return the ``limit`` lowest candidate keys in its group with a lower ``time_column``."""
    time_keys = [*group_keys, time_column]
    top_candidates = top_per_group(candidates, time_keys, "offer", limit).select(
        *time_keys, "offer"
    )
    events = top_candidates.unionByName(
        queries.select(time_keys).distinct(), allowMissingColumns=True
    )

    # Each rank is a running minimum. The greater of the candidate and that minimum carries over to the next rank.
    preceding_window = (
        Window.partitionBy(*group_keys)
        .orderBy(time_column, "offer")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_columns = [f"place_{i}" for i in range(limit)]
    events = events.withColumn("contender", col("offer"))
    for rank_column in rank_columns:
        carry_over = f"if(contender IS NULL OR {rank_column} IS NULL, NULL, greatest(contender, {rank_column}))"
        events = events.withColumn(
            rank_column, F.min("contender").over(preceding_window)
        ).withColumn("contender", expr(carry_over))

    keys_expr = f"array_compact(array({', '.join(rank_columns)})) AS keys"
    lowest_keys = write_and_read(
        events.filter("offer IS NULL").selectExpr(*time_keys, keys_expr)
    )
    return queries.join(lowest_keys, time_keys).selectExpr(
        "key", "explode(keys) AS neighbour"
    )
