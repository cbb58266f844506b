"""Tests for encoding, decoding and prefix token counts against the public tokenizer libraries."""

import json
import random
from array import array

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from newsloom.llm import byte_pairs, token_counts
from newsloom.llm.arrays import to_list_array
from newsloom.llm.vocabularies import CachedTokenEncoder, read_vocabulary
from newsloom.llm.words import WordCache
from tests.helpers import as_multiset, frame, records, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    edge_case_rows,
    load_sample_texts,
    tiktoken_encoding,
    with_conflicting_columns,
)

MERGES = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
FRAGMENTS = [
    *" \n\t\r\u00a0\u2003.,'!<|>1é日🙂",
    "  ",
    "'re",
    "'ll",
    "'s",
    "the",
    "ing",
    "A",
    "<|endoftext|>",
]
tricky_texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=14
).map("".join)


@pytest.fixture(scope="module")
def codec():
    return byte_pairs.BytePairCodec(read_vocabulary(RANKS))


@pytest.fixture(scope="module")
def counter():
    return token_counts.PrefixCounter(read_vocabulary(MERGES))


def counts_by_encoding_every_prefix(text):
    return [
        len(reference_token_ids(MERGES, text[:end])) for end in range(len(text) + 1)
    ]


@pytest.mark.parametrize(
    "file",
    [MERGES, "word_bpe_49k.json", "piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken"],
)
def test_per_word_encoding_matches_full_text_encoding(file, data_root):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *load_sample_texts(data_root),
        *("".join(rng.choices(FRAGMENTS, k=12)) for _ in range(2000)),
    ]
    if file.endswith(".model"):
        expected = sentencepiece.SentencePieceProcessor(
            model_proto=read_vocabulary(file)
        ).encode(texts)
    elif file.endswith(".json"):
        expected = [reference_token_ids(file, text) for text in texts]
    else:
        expected = [tiktoken_encoding(file).encode_ordinary(text) for text in texts]
    encoder = CachedTokenEncoder(file, read_vocabulary(file))
    assert (
        encoder.by_word
        and to_list_array(*encoder.encode(pa.array(texts))).to_pylist() == expected
    )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(read_vocabulary(MERGES))
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = CachedTokenEncoder(MERGES, json.dumps(config).encode())
    expected = Tokenizer.from_str(json.dumps(config)).encode("One, two.\nThree").ids
    assert (
        not encoder.by_word
        and encoder.encode(pa.array(["One, two.\nThree"]))[0].tolist() == expected
    )


def test_encodes_over_a_million_consecutive_spaces():
    ids, _ = CachedTokenEncoder(RANKS, read_vocabulary(RANKS)).encode(
        pa.array([" " * 1_100_000 + "x"])
    )
    space_id, last_id = tiktoken_encoding(RANKS).encode_ordinary("  x")
    assert ids.tolist() == [space_id] * 1_099_999 + [last_id]


def test_full_word_cache_retains_earliest_entries():
    cache_misses = []
    cache = WordCache(
        lambda words: [cache_misses.append(word) or word.encode() for word in words],
        np.uint8,
        capacity=64,
    )
    for text in ["a b c d e f", "a b f"]:
        assert cache.apply(pa.array([text]))[0].tobytes() == text.encode()
    assert cache_misses == ["a", " b", " c", " d", " e", " f", " f"]


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(tricky_texts, min_size=1, max_size=3))
def test_prefix_counts_match_encoding_each_prefix(counter, texts):
    assert to_list_array(*counter.table(pa.array(texts))).to_pylist() == [
        *map(counts_by_encoding_every_prefix, texts)
    ]


def test_token_counts_match_reference_on_edge_cases(spark):
    df = with_conflicting_columns(
        documents(spark, edge_case_rows()), "N_TOKENS", "over_limit"
    )
    counts_df = token_counts.count_tokens(df, MERGES, limit=20)
    expected_counts = [
        (doc_id, len(reference_token_ids(MERGES, text)))
        for doc_id, text in edge_case_rows()
    ]
    assert as_multiset(
        counts_df.select("doc_id", "n_tokens", "over_limit", "`a.b`")
    ) == as_multiset(
        [
            (doc_id, n_tokens, n_tokens > 20, "mine")
            for doc_id, n_tokens in expected_counts
        ]
    )


def test_truncation_keeps_longest_prefix_with_non_monotonic_token_counts(spark):
    texts = ["The international community", "short", "", None]
    df = documents(spark, list(enumerate(texts)))
    assert max(counts_by_encoding_every_prefix("The international")) > 2
    counts_df = token_counts.count_tokens(
        token_counts.with_prefix_counts(df, MERGES), MERGES, limit=2
    ).orderBy("doc_id")
    result_df = counts_df.select(
        token_counts.truncate_to_budget(2),
        "chars_within_limit",
        token_counts.tokens_in_prefix(100),
    )
    assert rows(result_df) == [
        ("The international", 17, 3),
        ("short", 5, 1),
        ("", 0, 0),
        (None, 0, 0),
    ]


def test_prefix_counts_reject_normalising_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.count_tokens(documents(spark, []), "word_bpe_49k.json", 10)


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(tricky_texts, min_size=1, max_size=3))
def test_codec_matches_tiktoken_and_round_trips(codec, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [
        tiktoken_encoding(RANKS).encode_ordinary(text) for text in texts
    ]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("alphabet", ["a", "ab", "=-", "thein"])
def test_single_and_batch_merges_prefer_leftmost_pair_on_ties(codec, alphabet):
    rng = random.Random(alphabet)
    texts = ["".join(rng.choices(alphabet, k=size)) for size in range(65, 128)]
    expected = [
        array("i", tiktoken_encoding(RANKS).encode_ordinary(text)).tobytes()
        for text in texts
    ]
    pieces = [text.encode() for text in texts]
    assert codec.merge_many(pieces, 128) == [*map(codec.merge, pieces)] == expected


@pytest.mark.parametrize("pattern", [byte_pairs.SPLIT_PATTERN, r"\S+\s*"])
def test_codec_supports_custom_vocabulary_and_split_pattern(data_root, pattern):
    file = "byte_bpe_multi_50k.tiktoken"
    texts = load_sample_texts(data_root)
    ids = byte_pairs.BytePairCodec(read_vocabulary(file), pattern).encode(
        pa.array(texts)
    )
    assert ids.to_pylist() == [
        tiktoken_encoding(file, pattern).encode_ordinary(text) for text in texts
    ]


def test_edge_case_rows_round_trip(spark):
    df = with_conflicting_columns(
        documents(spark, [*edge_case_rows(), (99, "z" * 100_000)]), "ids", "Decoded"
    )
    for result_df in (
        byte_pairs.round_trip(df, RANKS),
        byte_pairs.decode(byte_pairs.encode(df, RANKS), RANKS),
    ):
        actual = records(result_df)
        assert len(actual) == len(edge_case_rows()) + 1
        for row in actual:
            assert row["ids"] == tiktoken_encoding(RANKS).encode_ordinary(
                row["text"] or ""
            )
            assert row["decoded"] == (row["text"] or "").encode()


def test_invalid_token_ids_decode_to_null(spark):
    df = frame(
        spark,
        "ids array<int>",
        [([64],), ([],), (None,), ([64, None],), ([-1],), ([50256],), ([10**6],)],
    )
    assert rows(byte_pairs.decode(df, RANKS).select("decoded")) == [
        (b"a",),
        (b"",),
        *[(None,)] * 5,
    ]
