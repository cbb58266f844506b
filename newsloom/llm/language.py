"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily split, left to right, into the longest phrases that occur in a language's
reference text. A suffix automaton of the reference finds them in one transition per byte. Encoding a
phrase costs the logarithm of the reference length, so the total cost per byte estimates the
cross-entropy and is comparable across references of different lengths. The language with the lowest
cross-entropy is predicted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from newsloom.functions.expressions import constant
from newsloom.llm.arrays import sizes_to_offsets, concat_ranges
from newsloom.llm.frames import WorkerSingleton, annotate_texts, filter_by_annotations
from newsloom.llm.words import is_ascii_letter, split_words
from newsloom.operators.ranking import top_per_group

UNDETERMINED = "und"

# Parsing is vectorised across fixed-size chunks. The lead bytes before a chunk are used to predict its start state.
_STRETCH_BYTES, _LEAD_BYTES = 512, 64
_OVERSAMPLING = 8
# Baseline cost for text that matches no reference: each byte is encoded as a literal.
_UNSEEN_BYTE_PENALTY_BITS = 8


def learn_references(
    labelled_df: DataFrame, max_passages: int = 1024, passage_chars: int = 256
) -> dict[str, bytes]:
    """Build a reference text for each ``lang`` from a sample of at most ``max_passages`` rows in total.

    The limit is split evenly across languages; with many languages, raise it to about 100 per language.
    Each sampled row contributes ``passage_chars`` characters from a hash-based offset, so no single long
    or mislabelled text dominates a reference. Passages are deduplicated, and rows with no language or
    no letters are ignored. The automata use about 250 bytes per sampled byte on each worker.
    """
    valid_df = labelled_df.select("doc_id", "lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    lang_counts = dict(
        valid_df.groupBy("lang").count().limit(max_passages + 1).collect()
    )
    if len(lang_counts) > max_passages:
        raise ValueError(
            f"There are more languages than the {max_passages} passages to learn them from."
        )
    if not lang_counts:
        return {}

    passages_per_lang = max_passages // len(lang_counts)
    sample_bucket = pmod(
        xxhash64("doc_id", "text"),
        constant(lang_counts, "map<string, bigint>")[col("lang")],
    )
    start_sql = (
        f"1 + pmod(xxhash64(text), greatest(length(text) - {passage_chars} + 1, 1))"
    )
    passages_df = valid_df.filter(
        sample_bucket < passages_per_lang * _OVERSAMPLING
    ).selectExpr(
        "lang", f"substring(text, cast({start_sql} AS int), {passage_chars}) AS passage"
    )
    passages_by_lang = defaultdict(list)
    for lang, passage, _ in sorted(
        top_per_group(
            passages_df.distinct(), ["lang"], "xxhash64(passage)", passages_per_lang
        ).collect()
    ):
        passages_by_lang[lang].append(passage)
    return {
        lang: normalise(pa.array(passages))[0].tobytes()
        for lang, passages in passages_by_lang.items()
    }


def identify_languages(
    documents: DataFrame, references: Mapping[str, bytes]
) -> DataFrame:
    """Add ``lang_pred``, ``cross_entropy`` (bits per byte) and ``score`` (0 to 1), based only on ``text``.

    The score is near 1 when one language clearly fits best and near 0 when none fits. Tied languages
    split the score, and ties are broken by name. Texts that are null or have no letters get ``und``,
    score 0 and a null cross-entropy, as do all texts if ``references`` is empty. Duplicate rows are
    parsed independently. No shuffle is required.
    """
    parser = WorkerSingleton(documents.sparkSession, CrossParser, dict(references))
    output_schema = "lang_pred string, score double, cross_entropy double"
    return annotate_texts(
        documents, lambda texts: parser.get().predict(texts), output_schema
    )


def filter_by_language_score(
    documents: DataFrame, references: Mapping[str, bytes], min_score: float = 0.5
) -> DataFrame:
    """Keep rows where ``identify_languages`` predicts a known language with a score of at least ``min_score``."""
    is_identified = col("cross_entropy").isNotNull() & (col("score") >= min_score)
    return filter_by_annotations(
        documents,
        ["text"],
        lambda df: identify_languages(df, references),
        is_identified,
    )


def normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts and split on ASCII non-letters. Return the space-terminated words as bytes, and text offsets."""
    data, word_offsets, text_offsets = split_words(
        pc.utf8_lower(texts), lambda data: (data < 128) & ~is_ascii_letter(data)
    )
    return data, word_offsets[text_offsets]


def build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Return the transitions of the suffix automaton, whose paths from state 0 are the substrings of ``symbols``."""
    transitions = [{}]
    suffix_links = [-1]
    depths = [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        depths.append(depths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol], state = last, suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if depths[target] > depths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            depths.append(depths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol], state = clone, suffix_links[state]
    return transitions


class PhraseCounter:
    """Count phrases using a reference's suffix automaton, stored as a flat transition table.

    A missing transition starts a new phrase. Symbol 0 represents any byte absent from the reference.
    The table begins with one extra state per symbol, meaning "a phrase has just started with this
    symbol", so a low state index marks a phrase start.
    """

    def __init__(self, reference: bytes):
        alphabet, symbols = np.unique(
            np.frombuffer(reference, np.uint8), return_inverse=True
        )
        self._width = width = len(alphabet) + 1
        self._symbols = np.zeros(256, np.int32)
        self._symbols[alphabet] = np.arange(1, width)
        transitions = build_suffix_automaton((symbols + 1).tolist())
        states = [
            {},
            *(transitions[transitions[0][symbol]] for symbol in range(1, width)),
            *transitions,
        ]
        self._table = np.tile(np.arange(width, dtype=np.int32) * width, len(states))
        flat_indices = [
            state * width + symbol
            for state, edges in enumerate(states)
            for symbol in edges
        ]
        self._table[flat_indices] = [
            (width + target) * width for edges in states for target in edges.values()
        ]

    def count(
        self, chunks: np.ndarray, valid_mask: np.ndarray, continues: np.ndarray
    ) -> np.ndarray:
        """Count phrase starts in each chunk (column), excluding lead bytes and positions outside ``valid_mask``.

        Two parses of the same bytes converge at their first common phrase, so parsing the lead bytes
        almost always gives the previous chunk's end state. If it does not, and the chunk ``continues``
        the same text, the chunk is reparsed from the correct state.
        """
        lead_symbols, symbols = np.split(self._symbols.take(chunks), [_LEAD_BYTES])
        start_states = (
            self._read(np.zeros(len(continues), np.int32), lead_symbols)[0] * continues
        )
        end_states, is_phrase_start = self._read(start_states, symbols)
        for column in np.flatnonzero(
            continues & (start_states != np.roll(end_states, 1))
        ):
            while (
                column < len(continues)
                and continues[column]
                and start_states[column] != end_states[column - 1]
            ):
                start_states[column] = end_states[column - 1]
                end_states[column], is_phrase_start[:, column] = self._read_one(
                    int(start_states[column]), symbols[:, column].tolist()
                )
                column += 1
        return (is_phrase_start & valid_mask).sum(axis=0, dtype=np.int16)

    def _read(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the automaton over each column of symbols and return the end states and a mask of phrase starts."""
        is_phrase_start = np.empty(symbols.shape, bool)
        for step, row in enumerate(symbols):
            states = self._table.take(states + row)
            np.less(states, self._width**2, out=is_phrase_start[step])
        return states, is_phrase_start

    def _read_one(self, state: int, symbols: list[int]) -> tuple[int, np.ndarray]:
        table = memoryview(self._table)
        _, *states = accumulate(
            symbols,
            lambda prev_state, symbol: table[prev_state + symbol],
            initial=state,
        )
        return states[-1], np.less(states, self._width**2)


class CrossParser:
    """Language classifier backed by one suffix automaton per language."""

    def __init__(self, references: Mapping[str, bytes]):
        self._names = sorted(references)
        self._counters = [PhraseCounter(references[name]) for name in self._names]
        # A phrase costs at least 8 bits for its first byte, even with a very short reference.
        self._phrase_bits = np.log2(
            [256 + len(references[name]) for name in self._names]
        )

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the phrase count for each normalised text (row) and language (column)."""
        chunk_counts = -(-np.diff(offsets) // _STRETCH_BYTES)
        chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        starts = np.repeat(offsets[:-1], chunk_counts) + chunk_indices * _STRETCH_BYTES
        padded = np.pad(data, (_LEAD_BYTES, _STRETCH_BYTES))
        windows = np.lib.stride_tricks.sliding_window_view(
            padded, _LEAD_BYTES + _STRETCH_BYTES
        )
        chunks = np.ascontiguousarray(windows[starts].T)
        valid_mask = (
            np.arange(_STRETCH_BYTES)[:, None]
            < np.repeat(offsets[1:], chunk_counts) - starts
        )
        cumulative_counts = [
            sizes_to_offsets(counter.count(chunks, valid_mask, chunk_indices > 0))
            for counter in self._counters
        ]
        return np.diff(
            np.transpose(cumulative_counts)[sizes_to_offsets(chunk_counts)], axis=0
        )

    def predict(self, texts: pa.Array) -> tuple:
        """Return the predicted language, score and cross-entropy of each text."""
        if not self._names:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                pa.nulls(len(texts)),
            )
        data, offsets = normalise(texts)
        bits = self.phrases(data, offsets) * self._phrase_bits
        best_index = bits.argmin(axis=1)
        min_bits = bits.min(axis=1, keepdims=True)
        # The noise in a total cost is roughly its square root, so scale the margins by that.
        candidate_bits = np.column_stack(
            [bits, _UNSEEN_BYTE_PENALTY_BITS * np.diff(offsets)]
        )
        score = np.exp(
            -np.logaddexp.reduce(
                (min_bits - candidate_bits) / np.sqrt(min_bits + 1), axis=1
            )
        )
        has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        languages = pa.array([*self._names, UNDETERMINED]).take(
            np.where(has_letters, best_index, len(self._names))
        )
        return (
            languages,
            score * has_letters,
            pa.array(
                min_bits[:, 0] / np.maximum(np.diff(offsets), 1), mask=~has_letters
            ),
        )
