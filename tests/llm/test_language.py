"""Test cross-parsing against brute force and language identification on held-out texts."""

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from newsloom.llm import language
from newsloom.llm.arrays import flatten
from tests.helpers import as_multiset, frame, records
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def count_phrases_brute_force(text, reference):
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        start, count = end, count + 1
    return count


@pytest.fixture(scope="module")
def references(spark):
    sample_sizes = {"aa": 300, "bb": 4, "cc": 20}
    labelled_rows = [
        (doc_id, generate_text(doc_id, 80, lang), lang)
        for lang, size in sample_sizes.items()
        for doc_id in range(size)
    ]
    labelled_rows += [(1, generate_text(1, 80), "aa")] * 200 + [
        (None, None, "dd"),
        (2, "123", "dd"),
        (3, generate_text(3, 80), None),
    ]
    return language.learn_references(
        frame(spark, LABELLED_SCHEMA, labelled_rows), max_passages=90, passage_chars=200
    )


@settings(deadline=None)
@given(
    reference=st.text("ab ", max_size=40),
    texts=st.lists(st.text("abc ", max_size=40), min_size=1, max_size=4),
)
@example(
    reference=generate_text(1, 500),
    texts=[generate_text(2, 300), "", generate_text(1, 200)],
)
@example(
    reference="a" * 7,
    texts=[
        "a" * 5000,
        "a" * 512,
        "b" + "a" * 1024,
        "a" * 2000 + "b" * 700 + "a" * 2000,
    ],
)
def test_cross_parser_phrase_counts_match_brute_force(reference, texts):
    phrase_counts = language.CrossParser({"aa": reference.encode()}).phrases(
        *flatten(pa.array(texts))
    )
    assert phrase_counts[:, 0].tolist() == [
        count_phrases_brute_force(text.encode(), reference.encode()) for text in texts
    ]


def test_references_are_bounded_and_use_only_labelled_text_with_letters(references):
    assert set(references) == set(SYLLABLES)
    assert 25 * 180 < len(references["aa"]) <= 30 * 201


def test_identifies_held_out_texts_despite_class_imbalance(spark, references):
    held_out_rows = [
        (n, generate_text(f"new {n}", 12, lang).upper(), lang)
        for lang in SYLLABLES
        for n in range(50)
    ]
    predictions = records(
        language.identify_languages(
            frame(spark, LABELLED_SCHEMA, held_out_rows), references
        )
    )
    assert len(predictions) == 150 and all(
        row["lang_pred"] == row["lang"] and row["score"] > 0.9 for row in predictions
    )


def test_language_is_undetermined_exactly_when_text_has_no_letters(spark, references):
    df = with_conflicting_columns(
        documents(spark, edge_case_rows()), "score", "lang_pred"
    )
    predictions = records(language.identify_languages(df, references))
    assert len(predictions) == len(edge_case_rows())
    for row in predictions:
        has_letters = any(map(str.isalpha, row["text"] or ""))
        assert (
            row["lang_pred"] in (SYLLABLES if has_letters else ["und"])
            and 0 <= row["score"] <= has_letters
        )


def test_filter_drops_unseen_scripts_and_texts_without_letters(spark, references):
    input_rows = [
        (1, generate_text(1, 30)),
        (1, generate_text(1, 30)),
        (2, "日本語のテキスト" * 20),
        (3, None),
        (4, "12 34"),
    ]
    df = with_conflicting_columns(documents(spark, input_rows), "score", "carried_0")
    filtered_df = language.filter_by_language_score(df, references)
    assert filtered_df.columns == df.columns and as_multiset(
        filtered_df.select("doc_id", "score")
    ) == as_multiset([(1, "mine")] * 2)


def test_ties_break_alphabetically_and_empty_references_yield_undetermined(spark):
    df = documents(spark, [(1, "abc")])
    (tied_row,) = records(
        language.identify_languages(df, {"yy": b"abc ", "xx": b"abc "})
    )
    (undetermined_row,) = records(
        language.identify_languages(
            df, language.learn_references(frame(spark, LABELLED_SCHEMA, []))
        )
    )
    assert (
        tied_row["lang_pred"],
        undetermined_row["lang_pred"],
        undetermined_row["score"],
    ) == ("xx", "und", 0) and tied_row["score"] <= 0.5
