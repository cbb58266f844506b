"""Vectorised word splitting and per-word result caching."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsloom.llm.arrays import (
    to_binary_array,
    as_python,
    uint64_windows,
    flatten,
    mix64,
)

# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
CACHE_BYTES = 48 * 2**20


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, or tab through carriage return."""
    return (data == ord(" ")) | (data - np.uint8(9) < 5)


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes in A-Z or a-z."""
    return (data | np.uint8(32)) - np.uint8(ord("a")) < 26


def split_words(
    texts: pa.Array, is_delimiter: Callable[[np.ndarray], np.ndarray] = is_space
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a buffer of space-terminated words, per-word byte offsets, and per-text word offsets."""
    data, offsets = flatten(texts)
    data = np.insert(data, offsets[1:], ord(" "))
    delimiter_mask = is_delimiter(data)
    transitions = np.flatnonzero(np.diff(delimiter_mask, prepend=True))
    starts, ends = transitions[::2], transitions[1::2]
    data[ends], delimiter_mask[ends] = ord(" "), False
    word_offsets = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    return (
        data[~delimiter_mask],
        word_offsets,
        np.searchsorted(starts, offsets + np.arange(len(offsets))),
    )


def find_token_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets that no token in a typical vocabulary spans, plus the text boundaries.

    A boundary occurs before a space or line feed that follows a visible character, and before a comma
    or full stop that follows a letter.
    """
    before, after = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((after == ord(" ")) | (after == ord("\n"))) & ~is_space(before)
    for byte in _MULTIBYTE_SPACE_BYTES:
        is_boundary[2:-1] &= data[:-2] != byte
    is_boundary[1:-1] |= ((after == ord(",")) | (after == ord("."))) & is_ascii_letter(
        before
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class WordCache:
    """Splits texts into words with ``find_token_boundaries`` and caches each word's computed values.

    ``compute`` returns each uncached word's values as packed bytes of ``dtype``. If ``by_word`` is false,
    it receives full texts. Keys and results are stored in two flat arrays totalling at most ``capacity``
    bytes. On overflow, the newer half is evicted, since frequent words tend to appear early. Each word
    hashes to two slots that may hold its index, and the full key is compared to detect collisions.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], Iterable[bytes]],
        dtype: np.typing.DTypeLike,
        by_word: bool = True,
        capacity: int = CACHE_BYTES,
    ):
        self._compute = compute
        self._dtype = dtype
        self._by_word = by_word
        self._capacity = capacity
        # Empty slots point to a sentinel at index 0 that matches no word.
        self._words = self._results = pa.array([b""])
        self._slots = np.zeros(1 << (capacity // 16).bit_length(), np.int32)

    def apply(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened values for all texts and per-text offsets."""
        data, offsets = flatten(texts)
        boundaries = (
            find_token_boundaries(data, offsets)
            if self._by_word
            else np.unique(offsets)
        )
        words = to_binary_array(data, boundaries).dictionary_encode()
        results = self._look_up(words.dictionary.cast(pa.binary()))
        values, word_offsets = flatten(results.take(words.indices), self._dtype)
        return values, word_offsets[np.searchsorted(boundaries, offsets)]

    def _look_up(self, words: pa.Array) -> pa.Array:
        primary, secondary = (
            hashes & (len(self._slots) - 1)
            for hashes in _hash_words(words).view(np.int32).reshape(-1, 2).T
        )
        indices = np.empty(len(words), np.int32)
        misses = np.arange(len(words))
        for slots in (primary, secondary):
            indices[misses] = self._slots[slots[misses]]
            is_mismatch = pc.not_equal(
                self._words.take(indices[misses]), words.take(misses)
            )
            misses = misses[is_mismatch.to_numpy(zero_copy_only=False)]

        new_words = words.take(misses)
        new_results = pa.array(
            list(self._compute(as_python(new_words.cast(pa.string())))), pa.binary()
        )
        indices[misses] = np.arange(len(self._words), len(self._words) + len(new_words))
        pending = misses[::-1]
        for slots in (primary, secondary):
            insertable = pending[self._slots[slots[pending]] == 0]
            self._slots[slots[insertable]] = indices[insertable]
            pending = pending[self._slots[slots[pending]] != indices[pending]]
        self._words = pa.concat_arrays([self._words, new_words])
        self._results = results = pa.concat_arrays([self._results, new_results])
        while (
            self._words.nbytes + self._results.nbytes > self._capacity
            and len(self._words) > 1
        ):
            n_retained = (len(self._words) + 1) // 2
            self._words, self._results = (
                self._words[:n_retained],
                self._results[:n_retained],
            )
            self._slots[self._slots >= n_retained] = 0
        return results.take(indices)


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word's length and its first and last eight bytes."""
    data, offsets = flatten(words)
    windows = uint64_windows(data)
    sizes = np.diff(offsets)
    shift_bits = (8 * np.maximum(8 - sizes, 0)).astype(np.uint64)
    head, tail = (
        windows[starts] << shift_bits
        for starts in (offsets[:-1], np.maximum(offsets[1:] - 8, offsets[:-1]))
    )
    return mix64(mix64(head + sizes.astype(np.uint64)) ^ tail)
