"""Byte-level BPE encoding and decoding from a file of token ranks.

Each piece starts as single bytes. The adjacent pair with the lowest rank is merged, leftmost first,
until no pair forms a token. A segment tree over the byte positions stores each pair as
``rank << 32 | position``, so its root is the next merge. A merge updates three leaves: those of the
two merged tokens and of the preceding active token. A piece of n bytes thus takes O(n log n) steps.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct

from newsloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    as_python,
    sizes_to_offsets,
    count_true,
    flatten,
    concat_ranges,
)
from newsloom.llm.frames import WorkerSingleton, annotate, annotate_texts
from newsloom.llm.vocabularies import (
    SPLIT_PATTERN,
    parse_ranks,
    read_vocabulary,
    make_regex_splitter,
)
from newsloom.llm.words import WordCache

_NO_RANK = 2**31 - 1
_NO_PAIR = _NO_RANK << 32
_POSITION_MASK = 2**32 - 1
# Below this many pieces of a given width, vectorized merging is slower than looping over the pieces.
_VECTORIZE_THRESHOLD = 24


def encode(
    documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add token ``ids`` by encoding each match of ``pattern`` in ``text`` with the .tiktoken file at ``ranks_path``.

    There are no special tokens. Null or empty text yields no ids, and duplicate rows are each encoded.
    """
    codec = WorkerSingleton(
        documents.sparkSession, BytePairCodec, read_vocabulary(ranks_path), pattern
    )
    return annotate_texts(
        documents, lambda texts: [codec.get().encode(texts)], "ids array<int>"
    )


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, null if ``ids`` is null or contains a null or unknown id."""
    codec = WorkerSingleton(
        encoded_df.sparkSession, BytePairCodec, read_vocabulary(ranks_path)
    )

    def decode_batch(ids: pa.Array) -> pa.Array:
        return codec.get().decode(ids).cast(pa.binary())

    return annotate(
        encoded_df, struct(arrow_udf(decode_batch, "binary")("ids").alias("decoded"))
    )


def round_trip(
    documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single Python UDF."""
    codec = WorkerSingleton(
        documents.sparkSession, BytePairCodec, read_vocabulary(ranks_path), pattern
    )

    def encode_and_decode(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        ids = codec.get().encode(texts)
        return ids, codec.get().decode(ids)

    return annotate_texts(
        documents, encode_and_decode, "ids array<int>, decoded binary"
    )


class BytePairCodec:
    """BPE encoder and decoder for a rank file, which must include all 256 single-byte tokens."""

    def __init__(self, contents: bytes, pattern: str = SPLIT_PATTERN):
        self._ranks = ranks = parse_ranks(contents)
        self._byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)])
        rank_to_token = {rank: token for token, rank in ranks.items()}
        self._spellings = pa.array(
            map(rank_to_token.get, range(max(rank_to_token) + 2)), pa.large_binary()
        )
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        pairs = sorted(
            (ranks[a] << 32 | ranks[b], rank)
            for a, b, rank in splits
            if a in ranks and b in ranks
        )
        self._pairs, self._pair_ranks = np.array(
            [*pairs, (_NO_PAIR | _NO_RANK, _NO_RANK)]
        ).T.copy()
        self._split = make_regex_splitter(pattern)
        self._words = WordCache(
            self._encode_words, np.int32, by_word=pattern == SPLIT_PATTERN
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        return to_list_array(*self._words.apply(texts))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        unknown_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        data, token_offsets = flatten(tokens)
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        is_decodable = (
            count_true(tokens.is_null().to_numpy(zero_copy_only=False), offsets) == 0
        )
        return pc.if_else(
            pc.and_(ids.is_valid(), is_decodable),
            to_binary_array(data, token_offsets[offsets]),
            None,
        )

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        pieces_per_word = [
            [piece.encode() for piece, _ in self._split(word)] for word in words
        ]
        ids_by_piece = {}
        pieces_by_width = defaultdict(list)
        for piece in set(chain.from_iterable(pieces_per_word)):
            if piece in self._ranks:
                ids_by_piece[piece] = array("i", [self._ranks[piece]]).tobytes()
            else:
                pieces_by_width[1 << len(piece).bit_length()].append(piece)
        for width, pieces in pieces_by_width.items():
            merged = (
                self.merge_many(pieces, width)
                if len(pieces) >= _VECTORIZE_THRESHOLD
                else map(self.merge, pieces)
            )
            ids_by_piece.update(zip(pieces, merged, strict=True))
        return (b"".join(map(ids_by_piece.get, pieces)) for pieces in pieces_per_word)

    def merge(self, piece: bytes) -> bytes:
        """Apply BPE merges to one piece and return packed int32 ids. Tokens are indexed by their start offset."""
        size = len(piece)
        next_pos = array("i", range(1, size + 2))
        prev_pos = array("i", range(-1, size))
        tree = array("q", [_NO_PAIR]) * (2 * size)

        def get_merge_key(left: int) -> int:
            end = next_pos[next_pos[left]]
            return (
                self._ranks.get(piece[left:end], _NO_RANK) << 32 | left
                if end <= size
                else _NO_PAIR
            )

        def update(position: int, value: int) -> None:
            node = size + position
            while node and tree[node] != value:
                tree[node], value, node = value, min(value, tree[node ^ 1]), node >> 1

        for node in range(2 * size - 1, 0, -1):
            tree[node] = (
                get_merge_key(node - size)
                if node >= size
                else min(tree[2 * node], tree[2 * node + 1])
            )
        while tree[1] < _NO_PAIR:
            left = tree[1] & _POSITION_MASK
            right = next_pos[left]
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            update(right, _NO_PAIR)
            update(left, get_merge_key(left))
            if left:
                update(prev_pos[left], get_merge_key(prev_pos[left]))

        ids, start = array("i"), 0
        while start < size:
            ids.append(self._ranks[piece[start : next_pos[start]]])
            start = next_pos[start]
        return ids.tobytes()

    def merge_many(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Run a vectorized ``merge`` on pieces shorter than ``width`` (a power of two), with one tree per piece.

        The first leaf of each tree is an empty sentinel that prevents merges across piece boundaries.
        """
        data, offsets = flatten(pa.array(pieces, pa.large_binary()))
        row_offsets = np.arange(len(pieces) + 1) * width
        tokens = np.full(row_offsets[-1] + 1, _NO_RANK)
        next_pos = np.arange(1, len(tokens) + 1)
        prev_pos = np.arange(-1, len(tokens) - 1)
        trees = np.full((len(pieces), 2 * width), _NO_PAIR)
        nodes = trees.reshape(-1)

        def set_leaves(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            pairs = tokens[positions] << 32 | tokens[next_pos[positions]]
            pair_idx = np.searchsorted(self._pairs, pairs)
            tree_offset = 2 * (positions & -width)
            leaf = width | positions & (width - 1)
            ranks = np.where(
                self._pairs[pair_idx] == pairs, self._pair_ranks[pair_idx], _NO_RANK
            )
            nodes[tree_offset + leaf] = ranks << 32 | positions
            return tree_offset, leaf

        byte_positions = concat_ranges(row_offsets[:-1] + 1, np.diff(offsets))
        tokens[byte_positions] = self._byte_ranks[data]
        set_leaves(byte_positions)
        level_starts = [width >> height for height in range(1, width.bit_length())]
        for start in level_starts:
            children = trees[:, 2 * start : 4 * start]
            trees[:, start : 2 * start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        roots = 2 * row_offsets[:-1] + 1
        while len(roots := roots[nodes[roots] < _NO_PAIR]):
            left = nodes[roots] & _POSITION_MASK
            right = next_pos[left]
            tokens[left], tokens[right] = nodes[roots] >> 32, _NO_RANK
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            tree_offset, node = set_leaves(
                np.concatenate([right, left, prev_pos[left]])
            )
            for _ in level_starts:
                min_key = np.minimum(
                    nodes[tree_offset + node], nodes[tree_offset + (node ^ 1)]
                )
                node >>= 1
                nodes[tree_offset + node] = min_key

        active_idx = np.flatnonzero(tokens != _NO_RANK)
        return as_python(
            to_binary_array(
                tokens[active_idx].astype(np.int32),
                np.searchsorted(active_idx, row_offsets),
            )
        )
