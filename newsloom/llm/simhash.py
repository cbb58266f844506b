"""Near-duplicate detection using SimHash and an anchor-points similarity join (Afrati et al., 2012).

The anchors are the 4,096 codewords of the binary Golay code. Every 23-bit string is within the covering
radius of 3 of exactly one anchor, its home anchor. Each string is replicated to every anchor within that
radius plus the distance threshold, so it reaches the home anchor of every string within the threshold.

A code over all 64 bits would need hundreds of replicas of each fingerprint, so the code is applied to
three blocks that split the threshold: fingerprints within Hamming distance 4 differ by at most 1 bit in the
first block, at most 1 in the second, or none in the third. This takes about 12 replicas and misses no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, isnull, struct

from newsloom.llm.arrays import sizes_to_offsets, factorize, iter_chunks, concat_ranges
from newsloom.llm.frames import (
    annotate_texts,
    bucket_count,
    map_buckets,
    row_key,
    materialize_and_clean_shuffle,
)
from newsloom.llm.words import split_words
from newsloom.operators.graph import connected_components
from newsloom.operators.joins import join_skewed
from newsloom.operators.ranking import top_per_group
from newsloom.workspace import unique_name, write_and_read

CODE_BITS, CHECK_BITS, COVERING_RADIUS = 23, 11, 3
# The generator polynomial of the Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_N_BLOCKS = 3
# At this distance the offset table has 436,000 rows and each fingerprint has about 200 replicas.
MAX_DISTANCE = 11

_SHINGLES_PER_BATCH = 2**15
_COMPARISONS_PER_BATCH = 2**20


def with_fingerprints(
    documents: DataFrame, shingle_words: int = 4, seed: int = 42
) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``: the bits set in more than half of the XXH64 hashes of the text's shingles.

    Words are split on ASCII whitespace and ASCII-lowercased, and every occurrence of a shingle counts.
    A text with fewer than ``shingle_words`` words is a single shingle. Null or blank text gets fingerprint 0.
    """
    return annotate_texts(
        documents,
        lambda texts: [_compute_fingerprints(texts, shingle_words, seed)],
        "fingerprint bigint",
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints within Hamming distance ``max_distance`` are grouped transitively. Blank texts are grouped like
    any others. Duplicate rows are preserved, and sharing an id does not connect rows. A row with a null id belongs
    to its component but never supplies the label, so ``component_id`` is null if all of the component's ids are null.
    """
    fingerprints = with_fingerprints(
        documents.select("doc_id", "text"), shingle_words
    ).drop("text")
    members = _with_component_ids(write_and_read(fingerprints), max_distance)
    return members.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, from each group of ``near_duplicate_groups``.

    Null ids sort last, and a hash of the text breaks ties. The row is selected by aggregating per
    fingerprint and then per component, so groups are partially aggregated before the shuffle.
    """
    key_col = unique_name("key")
    row_number_col = unique_name("copy_no")
    keyed_df = documents.withColumn(key_col, row_key())
    fingerprints = with_fingerprints(
        keyed_df.select("doc_id", "text", key_col), shingle_words
    ).drop("text")
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", key_col)
    distinct_df = write_and_read(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    representatives = (
        _with_components(distinct_df, max_distance)
        .groupBy("component")
        .agg(F.min("first")[key_col].alias(key_col))
    )
    keys_to_keep = write_and_read(representatives.select(key_col))
    return (
        top_per_group(keyed_df, [key_col], "doc_id", 1, row_number_col)
        .join(keys_to_keep, key_col, "left_semi")
        .drop(key_col, row_number_col)
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int, seed: int) -> np.ndarray:
    data, word_offsets, row_offsets = split_words(pc.ascii_lower(texts))
    n_words = np.diff(row_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    first_word_indices = concat_ranges(row_offsets[:-1], n_shingles)
    starts = word_offsets[first_word_indices]
    ends = (
        word_offsets[
            first_word_indices
            + np.repeat(np.minimum(n_words, shingle_words), n_shingles)
        ]
        - 1
    )

    text_bytes = data.tobytes()
    shingle_offsets = sizes_to_offsets(n_shingles)
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for batch_start in range(0, len(starts), _SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        shingles = [
            text_bytes[start:end]
            for start, end in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8", len(shingles)
        )
        batch_offsets = np.clip(shingle_offsets - batch_start, 0, len(hashes))
        rows = np.flatnonzero(np.diff(batch_offsets))
        # Each sum counts four bit positions at once, one in each 16-bit lane of a uint64.
        for bit in range(16):
            sums = np.add.reduceat(
                hashes >> np.uint64(bit) & np.uint64(0x0001_0001_0001_0001),
                batch_offsets[rows],
            )
            bit_counts[rows, bit::16] += sums.view("<u2").reshape(-1, 4)
    return np.packbits(
        2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little"
    ).view("<i8")[:, 0]


def _with_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``component``, a representative fingerprint of each group. The input must be materialized and distinct."""
    components = connected_components(
        find_spanning_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    return fingerprints.join(components, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )


def _with_component_ids(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``component`` and ``component_id`` to each row.

    The largest groups of exact and near duplicates are labelled with a broadcast join to avoid skewed tasks.
    """
    n_copies = count("*").alias("n_copies")
    n_members = count("*").alias("n_members")
    distinct_df = write_and_read(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), n_copies
        )
    )
    members = write_and_read(_with_components(distinct_df, max_distance))
    component_ids = write_and_read(
        members.groupBy("component").agg(
            F.min("first_id").alias("component_id"), n_members
        )
    )
    labels = write_and_read(
        join_skewed(members.drop("first_id"), component_ids, "component", "n_members")
    )
    return join_skewed(fingerprints, labels, "fingerprint", "n_copies")


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 250_000
) -> DataFrame:
    """Return edges (``a``, ``b``) that give the same connected components as all pairs within ``max_distance``.

    The ``fingerprint`` values must be materialized and distinct. At each anchor, all replicas (the probe side)
    are compared with those whose home anchor it is (the build side). An anchor with more than ``tile_size``
    fingerprints is split into slices, with one tile per pair of build and probe slices. Each task emits at
    most one edge per fingerprint, regardless of how many pairs match.
    """
    spark = fingerprints.sparkSession
    replicas = _replicate_to_anchors(fingerprints, max_distance)
    # At most 4,096 rows per block.
    anchor_counts = write_and_read(replicas.groupBy("block", "anchor").count())
    slice_counts = anchor_counts.selectExpr(
        "*", f"(count - 1) DIV {tile_size} + 1 AS n_slices"
    )
    (n_rows,) = slice_counts.agg(expr("sum(count * n_slices)")).first()

    slice_sql = "pmod(xxhash64(fingerprint), n_slices)"
    probe_tiles_sql = f"sequence({slice_sql}, n_slices * n_slices - 1, n_slices)"
    build_tiles_sql = (
        f"sequence({slice_sql} * n_slices, {slice_sql} * n_slices + n_slices - 1)"
    )
    tiles = replicas.join(
        slice_counts.hint("broadcast"), ["block", "anchor"]
    ).selectExpr(
        "*",
        f"explode(if(at_home, array_union({probe_tiles_sql}, {build_tiles_sql}), {probe_tiles_sql})) AS tile",
    )
    bucketed_df = tiles.selectExpr(
        f"pmod(xxhash64(block, anchor, tile), {bucket_count(spark, n_rows, tile_size)}) AS bucket",
        "block",
        f"shiftleft(tile, {CODE_BITS}) | anchor AS cell",
        "fingerprint",
        f"at_home AND tile DIV n_slices = {slice_sql} AS resides",
        f"tile % n_slices = {slice_sql} AS visits",
    )
    return materialize_and_clean_shuffle(
        map_buckets(
            bucketed_df, partial(_find_bucket_edges, max_distance), "a bigint, b bigint"
        )
    )


def syndrome(word: int) -> int:
    """Return the remainder of a 23-bit word divided by the generator polynomial. Anchors have syndrome 0."""
    for shift in reversed(range(CODE_BITS - CHECK_BITS)):
        if word >> (shift + CHECK_BITS) & 1:
            word ^= _GENERATOR_POLYNOMIAL << shift
    return word


def _replicate_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each fingerprint to every anchor near one of its blocks.

    A block XOR an offset is an anchor if and only if both have the same syndrome, so this is a join
    with a static table of all offsets within the covering radius plus the block's threshold.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must lie between 0 and {MAX_DISTANCE}.")
    blocks = range(min(_N_BLOCKS, max_distance + 1))
    # Pack each bit's syndrome into the high bits so that one XOR accumulates both the offset and its syndrome.
    packed_bits = [
        syndrome(1 << bit) << CODE_BITS | 1 << bit for bit in range(CODE_BITS)
    ]
    offsets = [
        (block, *divmod(reduce(xor, flipped_bits, 0), 1 << CODE_BITS))
        for block in blocks
        for weight in range(COVERING_RADIUS + (max_distance - block) // _N_BLOCKS + 1)
        for flipped_bits in combinations(packed_bits, weight)
    ]
    offsets_df = fingerprints.sparkSession.createDataFrame(
        pa.table([*zip(*offsets)], ["block", "syndrome", "offset"])
    )

    parity_masks = [
        sum((syndrome(1 << bit) >> row & 1) << bit for bit in range(CODE_BITS))
        for row in range(CHECK_BITS)
    ]
    syndrome_sql = " + ".join(
        f"bit_count(word & {mask}) % 2 * {1 << row}L"
        for row, mask in enumerate(parity_masks)
    )
    words_sql = ", ".join(
        f"shiftrightunsigned(fingerprint, {CODE_BITS * block}) & {2**CODE_BITS - 1}"
        for block in blocks
    )
    blocks_df = fingerprints.selectExpr(
        "fingerprint", f"posexplode(array({words_sql})) AS (block, word)"
    )
    joined_df = blocks_df.withColumn("syndrome", expr(syndrome_sql)).join(
        offsets_df.hint("broadcast"), ["block", "syndrome"]
    )
    is_home_anchor_sql = f"bit_count(offset) <= {COVERING_RADIUS} AS at_home"
    return joined_df.selectExpr(
        "fingerprint", "block", "word ^ offset AS anchor", is_home_anchor_sql
    )


def _find_bucket_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare the probe and build sides at each anchor in a bucket, and yield a spanning forest of the matching pairs."""
    rows = pa.concat_batches(batches)
    blocks, cells, is_build, is_probe = (
        rows[name].to_numpy(zero_copy_only=False)
        for name in ("block", "cell", "resides", "visits")
    )
    fingerprints, nodes = np.unique(
        rows["fingerprint"].to_numpy().view(np.uint64), return_inverse=True
    )
    roots = np.arange(len(fingerprints))
    for block in np.unique(blocks):
        block_rows = np.flatnonzero(blocks == block)
        cell_ids = factorize(cells[block_rows])
        other_bits = [bit for bit in range(64) if bit // CODE_BITS != block]
        for mask in _agreement_masks(
            other_bits, max_distance, is_build[block_rows].sum() / (cell_ids.max() + 1)
        ):
            group_ids = factorize(
                cell_ids << 32
                | factorize(fingerprints[nodes[block_rows]] & np.uint64(mask))
            )
            for a, b in _iter_candidate_pairs(
                group_ids, nodes[block_rows], is_build[block_rows], is_probe[block_rows]
            ):
                is_match = (
                    np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance
                )
                roots = _union_components(roots, a[is_match], b[is_match])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    yield fingerprints[non_roots].view(np.int64), fingerprints[roots[non_roots]].view(
        np.int64
    )


def _agreement_masks(bits: list[int], max_distance: int, crowd: float) -> list[int]:
    """Return blocking masks such that near-duplicate fingerprints agree under at least one, while few others do.

    By the pigeonhole principle, one of ``max_distance + 1`` bands has no differing bit. The same applies to the
    remaining bits, which are split recursively while groups remain large and the bands are selective enough.
    ``crowd`` is the expected number of build-side fingerprints per group before masking.
    """
    masks = []
    for band_index in range(max_distance + 1):
        band = bits[band_index :: max_distance + 1]
        remaining_bits = [bit for bit in bits if bit not in band]
        group_size = crowd / 2 ** len(band)
        should_split = (
            group_size > 64
            and 2 ** (len(remaining_bits) // (max_distance + 1)) > max_distance + 1
        )
        submasks = (
            _agreement_masks(remaining_bits, max_distance, group_size)
            if should_split
            else [0]
        )
        masks += [sum(1 << bit for bit in band) | mask for mask in submasks]
    return masks


def _iter_candidate_pairs(
    group_ids: np.ndarray, nodes: np.ndarray, is_build: np.ndarray, is_probe: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs of probe and build nodes within each group, in chunks of bounded size."""
    build_nodes = nodes[is_build][np.argsort(group_ids[is_build])]
    offsets = sizes_to_offsets(
        np.bincount(group_ids[is_build], minlength=group_ids.max() + 1)
    )
    probe_nodes = nodes[is_probe]
    starts = offsets[group_ids[is_probe]]
    sizes = np.diff(offsets)[group_ids[is_probe]]
    for chunk in iter_chunks(sizes_to_offsets(sizes), _COMPARISONS_PER_BATCH):
        yield np.repeat(probe_nodes[chunk], sizes[chunk]), build_nodes[
            concat_ranges(starts[chunk], sizes[chunk])
        ]


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge components with union-find so that both endpoints of every edge share a root."""
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
