"""A run-length Burrows-Wheeler transform (BWT) index, sampled at run boundaries, for computing matching statistics.

The layout follows the r-index (Gagie, Navarro and Prezza, 2020). Matching statistics are computed in one
streaming pass, comparing the query with the two nearest samples on each mismatch (Boucher et al., 2021).
"""

from __future__ import annotations

from math import isqrt

import numpy as np

from newsloom.llm.arrays import sizes_to_offsets, uint64_windows, run_offsets

_SEED_BYTES = 5


def common_prefix_lengths(
    a: np.ndarray,
    a_starts: np.ndarray,
    b: np.ndarray,
    b_starts: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Return common prefix lengths in bytes, capped at ``limits``, for position pairs in two ``uint64_windows`` arrays."""
    lengths = np.zeros(len(limits), np.int64)
    active = np.flatnonzero(limits > 0)
    offset = 0
    while len(active):
        diff_bits = a[a_starts[active] + offset] ^ b[b_starts[active] + offset]
        lengths[active] += (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        )
        offset += 8
        active = active[(diff_bits == 0) & (limits[active] > offset)]
    return np.minimum(lengths, limits)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order, beginning with the empty suffix.

    Uses prefix doubling, re-sorting only the suffixes that are still tied.
    """
    size = len(text)
    suffix_array = np.arange(size + 1)
    ranks = np.empty(size + 1, np.int64)
    prefixes = (
        uint64_windows(text).byteswap() >> np.uint64(64 - 8 * _SEED_BYTES)
    ).astype(np.int64)
    keys = prefixes << 3 | np.minimum(size - suffix_array, _SEED_BYTES)
    tied = suffix_array.copy()
    prefix_length = _SEED_BYTES
    while len(tied):
        order = _fast_argsort(keys)
        starts = suffix_array[tied] = suffix_array[tied[order]]
        group_offsets = run_offsets(keys[order])
        group_sizes = np.diff(group_offsets)
        ranks[starts] = np.repeat(tied[group_offsets[:-1]], group_sizes)
        still_tied = np.repeat(group_sizes > 1, group_sizes)
        tied = tied[still_tied]
        starts = starts[still_tied]
        keys = ranks[starts] * (size + 1) + ranks[starts + prefix_length]
        prefix_length *= 2
    return suffix_array


def _fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute ``argsort``, using the much faster ``np.sort`` when each key and its index can be packed into an int64."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        return np.argsort(keys)
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)


class RunLengthIndex:
    """An index with one entry per BWT run, sampling the suffix array only at each run's first and last row.

    Runs are sorted by symbol and then by row, and each row is keyed as ``symbol << 32 | row``. A single binary
    search therefore finds the run containing a row, or the preceding and following runs of that symbol.
    Symbols are byte values plus one. Sentinel 0 precedes the text, and a sentinel run of 257 ends the table.
    """

    def __init__(self, text: np.ndarray, suffix_array: np.ndarray):
        self._size = len(text)
        self._text = uint64_windows(text)
        bwt = np.append(
            np.insert(text.astype(np.int16) + 1, 0, 0)[suffix_array], np.int16(257)
        )
        offsets = run_offsets(bwt)
        order = np.argsort(bwt[offsets[:-1]], kind="stable")
        first_rows = offsets[order]
        last_rows = offsets[order + 1] - 1
        symbols = bwt[first_rows].astype(np.int64) << 32
        self._first_keys = symbols | first_rows
        self._last_keys = symbols | last_rows
        self._first_samples, self._last_samples = (
            suffix_array.take(rows, mode="clip") for rows in (first_rows, last_rows)
        )
        # LF mapping: adding this to a row's key gives the row of the suffix that starts one byte earlier.
        self._step_back = (
            sizes_to_offsets(last_rows - first_rows + 1)[:-1] - self._first_keys
        )
        self.n_runs = len(order) - 1

    def matching_statistics(
        self, query: np.ndarray, max_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length (capped at ``max_length``) and text offset of the longest match at each ``query`` position.

        The query is split into chunks that are scanned backwards in lockstep. Each scan starts ``max_length - 1``
        bytes past the end of its chunk, which is all the lookahead that a capped length requires.
        """
        chunk_size = isqrt(len(query)) // 2 + 1
        starts = np.arange(0, len(query), chunk_size)
        padded = np.pad(query, (0, chunk_size + max_length))
        query_windows = uint64_windows(padded)
        lengths, positions = np.empty((2, chunk_size, len(starts)), np.int32)
        row = np.zeros_like(starts)
        length = np.zeros_like(starts)
        position = np.full_like(starts, self._size)
        for step in reversed(range(chunk_size + max_length - 1)):
            key = (padded[starts + step].astype(np.int64) + 1) << 32 | row
            run = np.searchsorted(self._first_keys, key, "right") - 1
            if len(mismatches := np.flatnonzero(key > self._last_keys[run])):
                (
                    run[mismatches],
                    key[mismatches],
                    length[mismatches],
                    position[mismatches],
                ) = self._jump(
                    run[mismatches],
                    key[mismatches] >> 32,
                    length[mismatches],
                    query_windows,
                    starts[mismatches] + step + 1,
                )
            row = key + self._step_back[run]
            length = np.minimum(length + 1, max_length)
            position = position - 1
            if step < chunk_size:
                lengths[step], positions[step] = length, position
        lengths, positions = (
            array.T.reshape(-1)[: len(query)] for array in (lengths, positions)
        )
        return (
            np.minimum(lengths, np.arange(len(query), 0, -1, dtype=np.int32)),
            positions,
        )

    def _jump(
        self,
        prev_run: np.ndarray,
        symbol: np.ndarray,
        length: np.ndarray,
        query_windows: np.ndarray,
        query_starts: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Move to the end of the symbol's previous run or the start of its next run, whichever gives the longer match.

        A symbol that is absent from the text maps to run 0, from which the next step leads to the empty suffix.
        """
        keys = np.stack([self._last_keys[prev_run], self._first_keys[prev_run + 1]])
        samples = np.stack(
            [self._last_samples[prev_run], self._first_samples[prev_run + 1]]
        )
        limits = np.where(
            keys >> 32 == symbol, np.minimum(length, self._size - samples), -1
        )
        match_lengths = common_prefix_lengths(
            query_windows,
            np.tile(query_starts, 2),
            self._text,
            samples.ravel(),
            limits.ravel(),
        ).reshape(2, -1)
        best_side = (match_lengths[1] > match_lengths[0]).astype(np.int64)
        key, length, position = (
            array[best_side, np.arange(len(best_side))]
            for array in (keys, match_lengths, samples)
        )
        run, is_absent = prev_run + best_side, length < 0
        run[is_absent], key[is_absent], position[is_absent] = (
            0,
            self._first_keys[0],
            self._size + 1,
        )
        return run, key, length, position
