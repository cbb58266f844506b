"""Exact token counts for every prefix of a text, using a byte-level BPE vocabulary.

Truncating token ids is not equivalent to tokenizing the truncated text, since a word's prefix may need
more tokens than the full word. Counts are computed by dynamic programming instead. A token sequence is
the BPE encoding of its bytes if and only if every adjacent pair is, so exactly one of the tokens ending
at a position can follow the last token of the preceding prefix, and

    count[end] = count[end - length of that token] + 1.

This runs once per distinct word, and a cumulative sum combines the results. No shuffle is needed.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, zip_longest
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, get, least, lit, substring, transform, when

from newsloom.llm.arrays import to_list_array
from newsloom.llm.frames import WorkerSingleton, annotate_texts
from newsloom.llm.vocabularies import parse_tokenizer, read_vocabulary
from newsloom.llm.words import WordCache

_PAIR_CACHE_SIZE = 200_000


def with_prefix_counts(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``prefix_counts``, where zero-based index i holds the token count of the first i characters of ``text``.

    ``vocabulary`` is a byte-level BPE file for the tokenizers library. Special tokens are not added, but
    any that appear in the text count as one token each. Null or empty text yields ``[0]``.
    """
    counter = _make_prefix_counter(documents, vocabulary)
    return annotate_texts(
        documents,
        lambda texts: [to_list_array(*counter.get().table(texts))],
        "prefix_counts array<int>",
    )


def tokens_in_prefix(n_characters: Column | int) -> Column:
    """Look up the token count of the first ``n_characters`` in ``prefix_counts``, clamping to the text length."""
    return get(
        "prefix_counts",
        least(lit(n_characters), F.size("prefix_counts") - 1).cast("int"),
    )


def truncate_to_budget(budget: Column | int) -> Column:
    """Return the longest prefix of ``text`` with at most ``budget`` tokens, using ``prefix_counts``."""
    valid_lengths = transform(
        "prefix_counts",
        lambda count, length: when(count <= budget, length).otherwise(0),
    )
    return substring("text", lit(1), array_max(valid_lengths))


def count_tokens(documents: DataFrame, vocabulary: str, limit: int) -> DataFrame:
    """Compute token budget metrics without storing the prefix counts.

    Adds ``n_tokens``, ``over_limit`` and ``chars_within_limit``, the length of the longest prefix with
    at most ``limit`` tokens. Null text is treated as empty, and duplicate rows are preserved.
    """
    if limit < 0:
        raise ValueError("The limit cannot be negative.")
    counter = _make_prefix_counter(documents, vocabulary)

    def compute_metrics(texts: pa.Array) -> tuple[np.ndarray, ...]:
        counts, offsets = counter.get().table(texts)
        totals = counts[offsets[1:] - 1]
        within_limit = np.flatnonzero(counts <= limit)
        return (
            totals,
            totals > limit,
            within_limit[np.searchsorted(within_limit, offsets[1:]) - 1] - offsets[:-1],
        )

    return annotate_texts(
        documents,
        compute_metrics,
        "n_tokens bigint, over_limit boolean, chars_within_limit bigint",
    )


def _make_prefix_counter(documents: DataFrame, vocabulary: str) -> WorkerSingleton:
    contents = read_vocabulary(vocabulary)
    config = json.loads(contents)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "ignore_merges", "end_of_word_suffix", "continuing_subword_prefix"),
    )
    unsupported += [
        token[flag]
        for token in config["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported
    ):
        raise ValueError(f"{vocabulary} is no plain byte-level BPE vocabulary.")
    return WorkerSingleton(documents.sparkSession, PrefixCounter, contents)


class PrefixCounter:
    """Prefix token counter for one vocabulary. Tokens use the file's representation of one character per byte."""

    def __init__(self, contents: bytes):
        tokenizer = parse_tokenizer(contents)
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._model = tokenizer.model
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, sorted(special_tokens, reverse=True))) or '(?!)'})"
        )
        self._tokens = ahocorasick.Automaton()
        for token in tokenizer.get_vocab(with_added_tokens=False):
            self._tokens.add_word(token, (token, len(token)))
        self._tokens.make_automaton()
        self._can_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._words = WordCache(self._steps, np.int16)

    def table(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token counts for all prefixes, including empty ones, and per-text offsets."""
        deltas, offsets = self._words.apply(texts)
        cumulative = np.cumsum(np.insert(deltas, offsets[:-1], 0), dtype=np.int32)
        offsets = offsets + np.arange(len(offsets))
        return (
            cumulative - np.repeat(cumulative[offsets[:-1]], np.diff(offsets)),
            offsets,
        )

    def _steps(self, words: list[str]) -> Iterator[bytes]:
        """Yield the per-character token count deltas of each word."""
        for word in words:
            counts = (
                self._with_specials(word)
                if self._specials.search(word)
                else self._plain(word)
            )
            yield array("h", map(sub, counts[1:], counts)).tobytes()

    def _with_specials(self, word: str) -> list[int]:
        """Return prefix counts, treating a partial special token as plain text and a complete one as one token."""
        counts, parts = [0], self._specials.split(word)
        for plain, special in zip_longest(parts[::2], parts[1::2], fillvalue=""):
            base_count, part_counts = counts[-1], self._plain(plain + special[:-1])
            counts += [base_count + count for count in part_counts[1:]]
            if special:
                counts.append(base_count + part_counts[len(plain)] + 1)
        return counts

    def _plain(self, text: str) -> list[int]:
        """Return the token count at each character offset of a text without special tokens."""
        counts, total = [0], 0
        previous_start = previous_total = 0
        for piece, (start, end) in self._split(text):
            piece_counts = self._within(piece)
            if len(piece) != end - start:
                piece_counts = [
                    piece_counts[i]
                    for i in accumulate(
                        (len(char.encode()) for char in text[start:end]), initial=0
                    )
                ]
            counts += (
                [total + count for count in piece_counts[1:]]
                if total
                else piece_counts[1:]
            )
            # Prefixes ending in whitespace or inside 're, 've or 'll are pre-tokenized differently from the full text.
            if start and text[start - 1 : start + 1].isspace():
                counts[start + 1] = previous_total + self._total(
                    text[previous_start : start + 1]
                )
            elif end - start == 3 and text[start] == "'":
                counts[start + 2] = total + self._total(text[start : start + 2])
            previous_start, previous_total, total = (
                start,
                total,
                total + piece_counts[-1],
            )
        return counts

    def _total(self, text: str) -> int:
        return sum(self._within(piece)[-1] for piece, _ in self._split(text))

    def _within(self, piece: str) -> list[int]:
        """Return the token count at each byte offset of one pre-tokenized piece."""
        counts = [0]
        last_tokens = [""]
        next_position = 0
        can_follow = self._can_follow
        for position, (token, size) in self._tokens.iter(piece):
            if position == next_position and can_follow(last_tokens[-size], token):
                counts.append(counts[-size] + 1)
                last_tokens.append(token)
                next_position += 1
        return counts

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether two concatenated tokens encode back to the same pair. ``left`` is empty at the start."""
        return [token.value for token in self._model.tokenize(left + right)] == [
            *filter(None, (left, right))
        ]
