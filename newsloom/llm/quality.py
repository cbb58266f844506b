"""Text quality filters based on tokeniser fertility and on word, symbol and repetition counts.

A tokeniser trained on ordinary prose encodes it at a stable number of characters per token. All-caps text,
symbol runs, encoded data and mojibake split into short tokens and single bytes, and spam has low token
diversity. Normal values vary by language, so the bands (accepted ranges) are derived from the corpus
for each language and script. Fixed thresholds apply where the corpus provides no baseline.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    median,
    sqrt,
    struct,
    when,
)

from newsloom.llm.arrays import (
    to_binary_array,
    factorize,
    count_true,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from newsloom.llm.frames import (
    WorkerSingleton,
    annotate,
    annotate_texts,
    filter_by_annotations,
    named,
)
from newsloom.llm.vocabularies import CachedTokenEncoder, read_vocabulary
from newsloom.llm.words import CACHE_BYTES, is_ascii_letter, split_words
from newsloom.operators.joins import LookupTable
from newsloom.workspace import unique_name, write_and_read

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
# Scripts that get their own bands. All other letters are grouped under the 'Other' script.
SCRIPTS = (
    "Latin",
    "Greek",
    "Cyrillic",
    "Hebrew",
    "Arabic",
    "Devanagari",
    "Bengali",
    "Tamil",
    "Thai",
    "Hangul",
    "Han",
)

_COUNT_FIELDS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
_FERTILITY_FIELDS = "n_tokens double, chars_per_token double, fallback_share double, token_entropy double"
# Entropy grows with text length, then saturates. Normalising by a similar curve lets one band cover all lengths.
_FERTILITY_METRICS = {
    "chars": "chars_per_token",
    "fallback": "fallback_share",
    "entropy": "token_entropy / log2(2 + 150 * n_tokens / (150 + n_tokens))",
}


@dataclass(frozen=True)
class FertilityThresholds:
    """Fixed thresholds for the fertility metrics. ``min_entropy`` is length-normalised; prose scores near 1."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    min_entropy: float


@dataclass(frozen=True)
class QualityRules:
    """Base thresholds, tolerances around the language or script medians, and fixed fallback thresholds."""

    min_words: int = 20
    max_repeated_percent: int = 30
    min_chars_per_token_ratio: float = 0.85
    max_chars_per_token_ratio: float = 1.5
    min_entropy_ratio: float = 0.92
    max_extra_fallback_share: float = 0.1
    min_documents_for_a_band: int = 20
    letterless_limits: FertilityThresholds = FertilityThresholds(2.0, 8.0, 0.1, 0.85)
    latin_limits: FertilityThresholds = FertilityThresholds(1.6, 8.0, 0.25, 0.7)
    # Tokenisers split even good prose in other scripts into single letters and bytes.
    other_limits: FertilityThresholds = FertilityThresholds(0.5, 8.0, 0.8, 0.6)


def measure(documents: DataFrame, vocabularies: Sequence[str]) -> DataFrame:
    """Add counts and fertility metrics for each ``text`` in a single pass without a shuffle.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in an
    8-word window that occurs more than once). ``script`` is the most frequent script among the letters.

    ``n_tokens``, ``chars_per_token``, ``fallback_share`` (fraction of tokens that are partial characters)
    and ``token_entropy`` (in bits) are computed on the words joined by single spaces and averaged over
    ``vocabularies``. For null or empty text, all metrics are 0 and the script is 'None'.
    """
    vocabulary_files = [(file, read_vocabulary(file)) for file in vocabularies]
    calculator = WorkerSingleton(
        documents.sparkSession, _QualityMetricsCalculator, vocabulary_files
    )
    schema = f"{_COUNT_FIELDS}, script string, {_FERTILITY_FIELDS}"
    return annotate_texts(
        documents, lambda texts: calculator.get().measure(texts), schema
    )


def compute_median_fertility(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return median fertility (``typical``) per ``script`` and ``lang``; a null language marks the script-level rollup.

    Uses the deduplicated texts that contain a letter and pass the base rules. Metrics are rounded so
    that each task's partial aggregate is a small histogram per group, regardless of group size.
    """
    rounded_metrics = {
        name: F.round(expr(metric_sql), 3)
        for name, metric_sql in _FERTILITY_METRICS.items()
    }
    lang_groups = explode(array_distinct(array("lang", lit(None)))).alias("lang")
    metric_cols = (metric.alias(name) for name, metric in rounded_metrics.items())
    eligible_df = metrics_df.filter(
        ~_fails_base_rules(rules) & (col("script") != "None")
    )
    distinct_df = eligible_df.select(
        "script", lang_groups, "word_chars", *metric_cols
    ).distinct()
    medians = struct(*(median(name).alias(name) for name in rounded_metrics))
    medians_df = distinct_df.groupBy("script", "lang").agg(
        count("*").alias("n_documents"), medians.alias("typical")
    )
    return medians_df.filter(col("n_documents") >= rules.min_documents_for_a_band)


def apply_quality_rules(
    metrics_df: DataFrame,
    rules: QualityRules = QualityRules(),
    medians_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``base_failed``, the applicable ``band``, the first rejection ``reason`` (if any) and ``kept``.

    Bands are relative to ``medians_df``, which defaults to ``compute_median_fertility`` of the input. They widen
    for short texts, whose metrics are noisier. A null or rare ``lang`` falls back to the band for its script.
    If the script is also rare, or the text has no letters, a 'fixed' band from ``rules`` applies.
    """
    if medians_df is None:
        metrics_df = write_and_read(metrics_df)
        medians_df = write_and_read(compute_median_fertility(metrics_df, rules))
    medians_df = medians_df.filter(col("script") != "None")
    medians_df = medians_df.hint(
        "broadcast"
        if LookupTable(medians_df.select("script", "lang")).is_small
        else "merge"
    )
    lang_median_col = unique_name("language")
    script_median_col = unique_name("script")
    lang_medians_df = medians_df.select(
        "script", "lang", col("typical").alias(lang_median_col)
    )
    script_medians_df = medians_df.filter(col("lang").isNull()).select(
        "script", col("typical").alias(script_median_col)
    )
    joined_df = metrics_df.join(lang_medians_df, ["script", "lang"], "left").join(
        script_medians_df, "script", "left"
    )

    baseline = coalesce(lang_median_col, script_median_col)
    noise_margin = 1 / sqrt(col("n_tokens") + 1)
    relative_reason = _fertility_rejection_reason(
        baseline["chars"] * (rules.min_chars_per_token_ratio - noise_margin),
        baseline["chars"] * (rules.max_chars_per_token_ratio + noise_margin),
        baseline["fallback"] + rules.max_extra_fallback_share + noise_margin,
        baseline["entropy"] * (rules.min_entropy_ratio - noise_margin / 4),
    )

    def check_fixed_thresholds(thresholds: FertilityThresholds) -> Column:
        return _fertility_rejection_reason(
            thresholds.min_chars_per_token * (1 - noise_margin),
            thresholds.max_chars_per_token * (1 + noise_margin),
            thresholds.max_fallback_share + noise_margin,
            thresholds.min_entropy * (1 - noise_margin / 4),
        )

    reason = (
        when(col("n_words") < rules.min_words, "too short")
        .when(_fails_base_rules(rules), "repeated words")
        .when(baseline.isNotNull(), relative_reason)
        .when(col("script") == "None", check_fixed_thresholds(rules.letterless_limits))
        .when(col("script") == "Latin", check_fixed_thresholds(rules.latin_limits))
        .otherwise(check_fixed_thresholds(rules.other_limits))
    )
    band = (
        when(col(lang_median_col).isNotNull(), "language")
        .when(col(script_median_col).isNotNull(), "script")
        .when(col("n_tokens") > 0, "fixed")
    )
    result = struct(
        _fails_base_rules(rules).alias("base_failed"),
        band.alias("band"),
        reason.alias("reason"),
        reason.isNull().alias("kept"),
    )
    return annotate(
        joined_df.select(
            *map(named, metrics_df.columns), lang_median_col, script_median_col
        ),
        result,
    ).drop(lang_median_col, script_median_col)


def filter_by_quality(
    documents: DataFrame,
    vocabularies: Sequence[str],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows whose ``text`` and ``lang`` pass ``apply_quality_rules``. Duplicates are kept or dropped together."""
    return filter_by_annotations(
        documents,
        ["text", "lang"],
        lambda df: apply_quality_rules(measure(df, vocabularies), rules),
        col("kept"),
    )


def _fails_base_rules(rules: QualityRules) -> Column:
    return expr(
        f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeated_percent} * n_words"
    )


def _fertility_rejection_reason(
    min_chars: Column, max_chars: Column, max_fallback: Column, min_entropy: Column
) -> Column:
    chars_per_token, fallback_share, entropy = map(expr, _FERTILITY_METRICS.values())
    return (
        when(fallback_share > max_fallback, "byte fallback")
        .when(chars_per_token < min_chars, "short tokens")
        .when(chars_per_token > max_chars, "long tokens")
        .when(entropy < min_entropy, "low entropy")
    )


class _QualityMetricsCalculator:
    def __init__(self, vocabulary_files: list[tuple[str, bytes]]):
        self._encoders = [
            CachedTokenEncoder(*file, CACHE_BYTES // len(vocabulary_files))
            for file in vocabulary_files
        ]
        all_chars = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        self._script_of = np.zeros(len(all_chars), np.uint8)
        for script_id, name in enumerate(("Letter", *SCRIPTS), 1):
            for match in regex.finditer(rf"\p{{{name}}}+", all_chars):
                self._script_of[match.start() : match.end()] = script_id
        self._script_names = pa.array(["None", "Other", *SCRIPTS])

    def measure(self, texts: pa.Array) -> list:
        data, word_offsets, row_offsets = split_words(texts)
        byte_offsets = word_offsets[row_offsets]
        n_words = np.diff(row_offsets)
        word_chars = (
            np.diff(byte_offsets)
            - n_words
            - count_true(data & 0xC0 == 0x80, byte_offsets)
        )
        n_symbols = count_true(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS]), byte_offsets
        )
        n_repeat_words = _count_repeated_words(
            factorize(to_binary_array(data, word_offsets)), row_offsets
        )
        normalised_texts = pc.ascii_rtrim(
            to_binary_array(data, byte_offsets).view(pa.large_string()), " "
        )
        n_chars = word_chars + np.maximum(n_words - 1, 0)
        fertility = np.mean(
            [
                _compute_fertility(encoder, normalised_texts, n_chars)
                for encoder in self._encoders
            ],
            axis=0,
        )
        script = self._main_scripts(data, byte_offsets)
        return [
            n_words,
            word_chars,
            n_symbols,
            _count_duplicate_lines(texts),
            n_repeat_words,
            script,
            *fertility,
        ]

    def _main_scripts(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        non_ascii_code_points = np.frombuffer(
            data[data >= 0x80].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        rows = np.repeat(np.arange(len(offsets) - 1), count_true(data >= 0xC0, offsets))
        letter_counts = np.zeros((len(offsets) - 1, len(self._script_names)), np.int64)
        np.add.at(letter_counts, (rows, self._script_of[non_ascii_code_points]), 1)
        letter_counts[:, 0] = 0
        letter_counts[:, self._script_of[ord("a")]] += np.diff(offsets) - count_true(
            ~is_ascii_letter(data), offsets
        )
        return self._script_names.take(letter_counts.argmax(axis=1))


def _compute_fertility(
    encoder: CachedTokenEncoder, texts: pa.Array, n_chars: np.ndarray
) -> list[np.ndarray]:
    token_ids, offsets = encoder.encode(texts)
    n_tokens = np.maximum(np.diff(offsets), 1)
    row_token_keys = np.sort(parent_indices(offsets) << 32 | token_ids)
    group_offsets = run_offsets(row_token_keys)
    rows = row_token_keys[group_offsets[:-1]] >> 32
    probabilities = np.diff(group_offsets) / n_tokens[rows]
    entropy = np.bincount(rows, -probabilities * np.log2(probabilities), len(texts))
    return [
        np.diff(offsets),
        n_chars / n_tokens,
        count_true(encoder.is_byte_fallback[token_ids], offsets) / n_tokens,
        entropy,
    ]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    rows = pc.list_parent_indices(lines).filter(is_non_blank).to_numpy()
    distinct_keys = np.unique(
        rows << 32 | factorize(lines.flatten().filter(is_non_blank))
    )
    return np.bincount(rows, minlength=len(texts)) - np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _count_repeated_words(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the words in each text that are covered by a repeated n-gram of ``REPEAT_WINDOW`` words.

    The n-gram size doubles on each iteration, and only n-grams whose halves both repeat are checked.
    """
    rows = parent_indices(offsets)
    starts = np.flatnonzero(rows[:-1] == rows[1:])
    n_distinct = word_ids.max(initial=0) + 1
    keys = (rows[starts] * n_distinct + word_ids[starts]) * n_distinct + word_ids[
        starts + 1
    ]
    ngram_size = 2
    while True:
        ngram_ids = factorize(keys)
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
        if ngram_size == REPEAT_WINDOW:
            break
        second_half = np.minimum(
            np.searchsorted(starts, starts + ngram_size), len(starts) - 1
        )
        both_repeat = (starts[second_half] == starts + ngram_size) & (
            rows[starts[second_half]] == rows[starts]
        )
        starts = starts[both_repeat]
        keys = (ngram_ids << 32 | ngram_ids[second_half])[both_repeat]
        ngram_size = 2 * ngram_size
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[concat_ranges(starts, np.full(len(starts), ngram_size))] = True
    return count_true(is_covered, offsets)
