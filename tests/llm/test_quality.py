"""Test text counts and tokenizer fertility against brute force, and the quality filter thresholds."""

import base64
import math
import random
import re
from collections import Counter

import pytest
import sentencepiece

from newsloom.llm import quality
from newsloom.llm.queries import QUALITY_VOCABULARIES
from newsloom.llm.vocabularies import read_vocabulary
from tests.helpers import as_multiset, frame, records, rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def reference_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return [
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def reference_fertility(text, model):
    normalized_text = " ".join(WORD_PATTERN.findall(text))
    tokens = model.encode(normalized_text, out_type=str)
    denominator = max(len(tokens), 1)
    entropy = -sum(
        count / denominator * math.log2(count / denominator)
        for count in Counter(tokens).values()
    )
    return [
        len(tokens),
        len(normalized_text) / denominator,
        sum(bool(re.match("<0x[89A-F].>", token)) for token in tokens) / denominator,
        entropy,
    ]


def test_metrics_match_brute_force(spark, data_root):
    rng = random.Random(0)
    model = sentencepiece.SentencePieceProcessor(
        model_proto=read_vocabulary(SENTENCEPIECE_MODEL)
    )
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", " \n"], k=rng.randrange(60)))
        for _ in range(300)
    ]
    input_rows = [
        *edge_case_rows(),
        *enumerate(
            [
                *load_sample_texts(data_root),
                *repetitive_texts,
                "a " * 8,
                "a " * 8,
                "a " * 9,
            ]
        ),
    ]
    metric_rows = records(
        quality.measure(
            with_conflicting_columns(documents(spark, input_rows), "n_words", "script"),
            [SENTENCEPIECE_MODEL],
        )
    )
    assert len(metric_rows) == len(input_rows)
    for row in metric_rows:
        counts = [
            row[name]
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        ]
        fertility = [
            row[name]
            for name in (
                "n_tokens",
                "chars_per_token",
                "fallback_share",
                "token_entropy",
            )
        ]
        assert counts == reference_counts(row["text"] or "")
        assert fertility == pytest.approx(reference_fertility(row["text"] or "", model))


def test_detects_dominant_script(spark):
    texts = ["plain é", "a привет", "漢字", "ሰላም", "12 !", None]
    metrics_df = quality.measure(
        documents(spark, list(enumerate(texts))), [SENTENCEPIECE_MODEL]
    ).orderBy("doc_id")
    assert [script for (script,) in rows(metrics_df.select("script"))] == [
        "Latin",
        "Cyrillic",
        "Han",
        "Other",
        "None",
        "None",
    ]


def test_applies_per_language_thresholds(spark):
    # Synthetic low-quality texts: base64 noise, corrupted characters and keyword spam.
    rng = random.Random(0)
    noise = " ".join(base64.b64encode(rng.randbytes(9)).decode() for _ in range(100))
    corrupted = " ".join(
        word + chr(rng.randrange(0xE000, 0xF000))
        for word in generate_text(0, 100).split()
    )
    spam = " ".join(rng.choices(["a", "to", "I", "of", "e", "o"], k=300))
    long_words = " ".join(
        rng.choices(
            ["international", "administration", "responsibility", "understanding"], k=60
        )
    )
    cases = [
        *(
            (generate_text(n, 40 + 10 * n, lang), lang, "language", None)
            for lang in ("aa", "bb", "cc")
            for n in range(30)
        ),
        *[(noise, "aa", "language", "short tokens")] * 100,
        (corrupted, "aa", "language", "byte fallback"),
        (spam, "aa", "language", "low entropy"),
        (long_words, "aa", "language", "long tokens"),
        (generate_text(1, 19), "aa", "language", "too short"),
        (generate_text(1, 20), "aa", "language", None),
        (generate_text(1, 30) * 3, "aa", "language", "repeated words"),
        (generate_text(1, 100, "cc"), None, "script", None),
        (generate_text(2, 100, "cc"), "rare", "script", None),
        (
            " ".join(chr(0x1200 + n) * 3 for n in range(30)),
            "aa",
            "fixed",
            "byte fallback",
        ),
        (None, None, None, "too short"),
    ]
    df = frame(spark, "text string, lang string", [case[:2] for case in cases])
    df = with_conflicting_columns(df, "kept", "typical", "n_tokens")
    evaluated_df = quality.apply_quality_rules(
        quality.measure(df, QUALITY_VOCABULARIES)
    )
    assert as_multiset(
        evaluated_df.select("text", "lang", "band", "reason")
    ) == as_multiset(cases)
    filtered_df = quality.filter_by_quality(df, QUALITY_VOCABULARIES)
    assert filtered_df.columns == df.columns
    assert as_multiset(filtered_df.select("text", "kept")) == as_multiset(
        [(case[0], "mine") for case in cases if case[3] is None]
    )


def evaluate_quality(spark, texts):
    df = frame(spark, "text string, lang string", [(text, "aa") for text in texts])
    return quality.apply_quality_rules(quality.measure(df, QUALITY_VOCABULARIES))


def test_rare_scripts_fall_back_to_fixed_thresholds(spark):
    # All texts are synthetic: base64 noise, corrupted characters, keyword spam and a few sentences.
    rng = random.Random(0)
    long_words = ["international", "administration", "responsibility", "understanding"]
    reason_by_text = {
        " ".join(
            base64.b64encode(rng.randbytes(9)).decode() for _ in range(100)
        ): "short tokens",
        " ".join(
            word + chr(rng.randrange(0xE000, 0xF000))
            for word in generate_text(0, 100).split()
        ): "byte fallback",
        " ".join(rng.choices(["a", "to", "I", "of", "e", "o"], k=300)): "low entropy",
        " ".join(
            rng.choices(["и", "на", "не", "что", "по", "он"], k=300)
        ): "low entropy",
        " ".join(rng.choices(long_words, k=60)): "long tokens",
        "The committee met on Tuesday to discuss the new budget, and after a long debate "
        "its members agreed to repair the old bridge before the winter begins.": None,
        "समिति ने मंगलवार को नए बजट पर चर्चा करने के लिए बैठक की और लंबी बहस के बाद "
        "सदस्यों ने सर्दियों से पहले पुराने पुल की मरम्मत का फैसला किया।": None,
        **{generate_text(1, 100, lang): None for lang in ("aa", "bb", "cc")},
    }
    expected = [(text, "fixed", reason) for text, reason in reason_by_text.items()]
    assert as_multiset(
        evaluate_quality(spark, reason_by_text).select("text", "band", "reason")
    ) == as_multiset(expected)


@pytest.mark.parametrize("n_texts", [19, 20, 60])
def test_rejects_texts_without_letters_regardless_of_sample_size(spark, n_texts):
    # Synthetic texts containing only digits or symbols.
    rng, alphabets = random.Random(0), ["0123456789", "#*$%&|<>=-"]
    texts = [
        " ".join("".join(rng.choices(alphabets[n % 2], k=5)) for _ in range(40 + n))
        for n in range(n_texts)
    ]
    assert as_multiset(
        evaluate_quality(spark, texts).select("script", "band", "kept")
    ) == {("None", "fixed", False): n_texts}
