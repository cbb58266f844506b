"""Tests for entity, keyword and topic enrichment using built-in operators, large-dictionary fallbacks and models."""

import random
import sys
from types import SimpleNamespace

import pytest

from newsloom.enrichment.curate import Dictionaries, curate, preview
from newsloom.enrichment.gazetteer import Gazetteer
from newsloom.enrichment.models import (
    ModelEnricher,
    SpacyModel,
    apply_model,
    make_dictionary_model_loader,
)
from newsloom.enrichment.queries import batch_annotate
from newsloom.enrichment.space_topics import space_topics
from newsloom.enrichment.topics import TopicLexicon
from newsloom.enrichment.word_tags import WordTags
from newsloom.schemas import ANNOTATION_COLUMNS, CURATED_COLUMNS, TABLE_SCHEMAS
from tests import small_feed
from tests.helpers import TOKEN_PATTERN, as_multiset, frame, rows

LEXICON_SCHEMA = "priority int, category string, term string"


def make_summaries_df(spark, summaries):
    return frame(spark, "id bigint, summary string", list(enumerate(summaries)))


def enricher(spark, strategy):
    lexicon_df, gazetteer_df, word_tags_df = small_feed.tables(spark)
    if strategy == "model":
        return ModelEnricher(
            make_dictionary_model_loader(lexicon_df, gazetteer_df, word_tags_df)
        )
    if strategy == "shuffle":
        return Dictionaries(
            TopicLexicon(lexicon_df, 0),
            Gazetteer(gazetteer_df, 0),
            WordTags(word_tags_df, broadcast_limit=0),
        )
    return small_feed.dictionaries(spark)


@pytest.mark.parametrize("route", ["broadcast", "shuffle", "model"])
def test_each_strategy_produces_expected_annotations(spark, route):
    long_text = "filler " * 20_000 + "Ken Ito saw a nebula"
    expected = {
        **small_feed.ANNOTATIONS,
        long_text: ("", "Ken Ito", "", "nebula", "astronomy"),
    }
    annotated_df = enricher(spark, route).annotate(
        make_summaries_df(spark, expected), "id"
    )
    assert {
        row[0]: row[1:]
        for row in rows(annotated_df.select("summary", *ANNOTATION_COLUMNS))
    } == expected


@pytest.mark.parametrize("inline_limit", [0, 1_000])
def test_scores_count_tokens_containing_each_term(spark, inline_limit):
    terms = [
        "ab",
        "AB",
        "aba",
        "b",
        "a b",
        "a-b",
        "-",
        "]",
        "",
        " ",
        "é",
        "ς",
        "σ",
        "İ",
        "i",
        "aİb",
        "\U0001f680",
    ]
    rng = random.Random(0)
    alphabets = ["aAb -]É\U0001f680", "abİΣ'. i\N{COMBINING DOT ABOVE}"]
    summaries = [
        "".join(rng.choices(alphabet, k=12))
        for alphabet in alphabets
        for _ in range(150)
    ]
    expected = [
        (
            id,
            f"{index:02d}",
            sum(
                bool(term) and term.lower() in token.lower()
                for token in TOKEN_PATTERN.findall(summary)
            ),
        )
        for id, summary in enumerate(summaries)
        for index, term in enumerate(terms)
    ]
    entries_df = frame(
        spark,
        LEXICON_SCHEMA,
        [(1, f"{index:02d}", term) for index, term in enumerate(terms)],
    )
    lexicon = TopicLexicon(entries_df, inline_limit)
    assert as_multiset(
        lexicon.scores(make_summaries_df(spark, summaries)).drop("summary")
    ) == as_multiset(expected)


def test_classification_breaks_ties_by_smallest_priority_then_name(spark):
    entries = [
        (5, "c", "x"),
        (1, "c", "y z"),
        (2, "b", "x"),
        (2, "b", "w"),
        (2, "a", "w"),
        *[(3, "d", "v")] * 2,
    ]
    lexicon = TopicLexicon(frame(spark, LEXICON_SCHEMA, entries))
    summaries_df = make_summaries_df(spark, ["x", "w", "x v", "Y  z", "vv", None])
    assert rows(lexicon.classify(summaries_df).drop("id", "summary")) == [
        ("c", 1, "tie"),
        ("a", 1, "tie"),
        ("d", 2, "clear"),
        ("c", 0, "default"),
        ("d", 2, "clear"),
        ("", 0, "empty"),
    ]
    assert rows(
        lexicon.classify(summaries_df, unmatched="other")
        .filter("id = 3")
        .select("category")
    ) == [("other",)]
    phrase_results = [
        row[1:] for row in sorted(rows(lexicon.classify_by_phrases(summaries_df)))
    ]
    assert phrase_results == [
        ("c", 1),
        ("a", 1),
        ("d", 2),
        ("c", 1),
        ("unclassified", 0),
        ("", 0),
    ]


def test_default_lexicon_covers_space_news(spark):
    lexicon = TopicLexicon(space_topics(spark))
    assert (
        lexicon.categories[::5] == ["science", "security", "space future"]
        and lexicon.entries.count() == 109
    )
    classified_df = lexicon.classify(
        make_summaries_df(
            spark, ["SpaceX courts investors", "Astronauts rest", "Climate change"]
        )
    )
    assert rows(classified_df.select("category")) == [
        ("commercial",),
        ("astronautics",),
        ("science",),
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_mentions_drop_nested_spans_and_keep_partial_overlaps(spark, broadcast_limit):
    rng = random.Random(1)
    entities = {
        (" ".join(rng.choices("ABC-", k=rng.randint(1, 7))), rng.choice("XY"))
        for _ in range(60)
    }
    summaries = [" ".join(rng.choices("ABC-a", k=rng.randrange(30))) for _ in range(80)]
    expected = []
    for id, summary in enumerate(summaries):
        words = summary.split()
        matches = [
            (start, len(term.split()), term, label)
            for term, label in entities
            for start in range(len(words))
            if words[start : start + len(term.split())] == term.split()
        ]
        spans = [set(range(start, start + length)) for start, length, *_ in matches]
        expected += [
            (id, *match)
            for match, span in zip(matches, spans)
            if not any(span < other for other in spans)
        ]
    entries_df = frame(
        spark,
        TABLE_SCHEMAS["gazetteer"],
        [*entities, *entities, (None, "X"), (" ", "X"), ("a", None)],
    )
    assert as_multiset(
        Gazetteer(entries_df, broadcast_limit).mentions(
            make_summaries_df(spark, summaries)
        )
    ) == as_multiset(expected)


def test_curate_emits_one_row_per_author_entry(spark, dictionaries):
    with_authors = small_feed.item(1, None, names=["B", None, "B"], summary=6)
    without_authors = small_feed.item(2, 2, names=[])
    articles_df = small_feed.items(spark, [with_authors, without_authors])
    article = (
        None,
        "Dust covers Mars.",
        "Alpha",
        "2025-01-01",
        "2025-01-01",
        "Item None",
        "article",
    )
    expected = [
        (*article, name, "None", "None", "Mars", "Dust", "missions")
        for name in (None, "B", "B")
    ]
    assert as_multiset(
        curate(articles_df, dictionaries).select(CURATED_COLUMNS)
    ) == as_multiset(expected)
    assert rows(preview(articles_df, dictionaries, size=2)) == [
        (1, *expected[0]),
        (2, *expected[1]),
    ]


def test_custom_model_annotation_skips_null_and_empty_text(spark, dictionaries):
    summaries_df = make_summaries_df(spark, ["star", None, "", "star"])
    annotated_df = apply_model(
        summaries_df, lambda: lambda text: [text[0], text.upper()], ["first", "upper"]
    )
    assert rows(annotated_df.drop("id", "summary")) == [
        ("s", "STAR"),
        ("", ""),
        ("", ""),
        ("s", "STAR"),
    ]
    with_lexicon_df = ModelEnricher(lambda: list, dictionaries.lexicon).annotate(
        summaries_df
    )
    assert rows(with_lexicon_df.select(ANNOTATION_COLUMNS))[:2] == [
        ("s", "t", "a", "r", "astronomy"),
        ("",) * 5,
    ]


def test_model_loader_rejects_dictionaries_over_broadcast_limit(spark):
    with pytest.raises(ValueError, match="too large"):
        make_dictionary_model_loader(*small_feed.tables(spark), broadcast_limit=100)


def test_batch_annotate_uses_supplied_model(spark, tmp_path):
    small_feed.items(spark).write.parquet(f"{tmp_path}/feed_articles.parquet")
    annotated_df = batch_annotate(
        spark, str(tmp_path), lambda: lambda text: text.split()[:5]
    )
    assert rows(annotated_df.filter("id IN (1, 8)").orderBy("id")) == [
        (1, "NASA", "funds", "new", "research", "on"),
        (8, *[""] * 5),
    ]


def test_spacy_model_extracts_entities_and_keywords(monkeypatch):
    # Stub the spaCy package with only the attributes the model reads.
    spans = [
        ("Zeta", "ORG"),
        ("Acme", "ORG"),
        ("Acme", "ORG"),
        ("Peru", "GPE"),
        ("Mars", "LOC"),
    ]
    tokens = [("red", "ADJ"), ("Dust", "NOUN"), ("Mars", "PROPN"), ("covers", "VERB")]
    doc_class = type(
        "Document",
        (list,),
        {"ents": [SimpleNamespace(text=text, label_=label) for text, label in spans]},
    )
    doc = doc_class(SimpleNamespace(text=text, pos_=tag) for text, tag in tokens)
    pipeline = SimpleNamespace(max_length=2, pipe=lambda texts: [doc for _ in texts])
    monkeypatch.setitem(
        sys.modules, "spacy", SimpleNamespace(load=lambda name, exclude: pipeline)
    )
    assert SpacyModel()("whole text") == ["Acme, Zeta", "", "Mars", "Dust, red"]
    assert pipeline.max_length == len("whole text")

    monkeypatch.setitem(sys.modules, "spacy", None)
    with pytest.raises(RuntimeError, match="Install spacy"):
        SpacyModel()
