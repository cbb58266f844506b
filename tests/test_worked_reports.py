"""Tests that run each report on a few synthetic articles and compare against hand-calculated results."""

import math
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.cli import discover_queries
from newsloom.schemas import TABLE_SCHEMAS
from tests.helpers import as_multiset, rows
from tests.small_feed import ITEMS, NAMES, START, TOPICS, WORDS, item, make_response

DICTIONARIES = {
    "topic_lexicon": [
        (n, name, term, None)
        for n, (name, terms) in enumerate(TOPICS.items(), 1)
        for term in terms
    ],
    "gazetteer": [
        (term, label)
        for label, terms in (NAMES | {"PRODUCT": ["Kite", "Lark"]}).items()
        for term in terms
    ],
    "word_tags": [
        (word, tag) for tag, words in WORDS.items() for word in words.split()
    ],
}
JANUARY, FEBRUARY, MARCH, APRIL = (datetime(2025, month, 1) for month in (1, 2, 3, 4))


@pytest.fixture
def check(spark, tmp_path):
    def normalize_rows(result_rows):
        return as_multiset(
            [
                tuple(
                    round(value, 9) if isinstance(value, float) else value
                    for value in row
                )
                for row in result_rows
            ]
        )

    def assert_query_result(query_name, expected, **tables):
        for table_name, table_rows in (DICTIONARIES | tables).items():
            schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
            records = [
                (
                    row
                    if isinstance(row, dict)
                    else dict(zip(schema.names, row, strict=True))
                )
                for row in table_rows
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema),
                tmp_path / f"{table_name}.parquet",
            )
        assert normalize_rows(
            rows(discover_queries()[query_name](spark, str(tmp_path)))
        ) == normalize_rows(expected)

    return assert_query_result


def feed(*articles):
    """Build items with ids null, 1, 2, ... from (summary, day, site) tuples, plus a duplicate that must be ignored."""
    with_defaults = [
        (*article, *("2025-01-06", "Alpha")[len(article) - 1 :]) for article in articles
    ]
    unique_items = [
        item(n, n or None, site, day, summary=summary)
        for n, (summary, day, site) in enumerate(with_defaults)
    ]
    return [*unique_items, item(999, None, "Repeat", summary="NASA launch")]


def test_run_audit(check):
    pages = [
        make_response(1, [{"id": 1}, {"id": 1}, {}, None]),
        make_response(2, [{"id": 9}]),
        make_response(3, run_id=2, body='{"count": 1, "results": [{}, {"id": 2}]}'),
        make_response(4, run_id=3, status_code=500),
        make_response(5, feed="blogs", body='{"results": [{"id": 1}]}'),
    ]
    expected = [
        (1, "articles", 10, 3, 2, 2, 8),
        (2, "articles", 1, 2, 2, 1, 0),
        (3, "articles", None, 0, 0, 0, None),
    ]
    check(
        "feed_run_audit",
        [*expected, (1, "blogs", None, 1, 1, 1, None)],
        feed_pages=pages,
    )


def test_quality_by_site(check):
    expected = [
        ("Alpha", 4, 4, 0, 0, 0, 5, 4),
        ("Beta", 5, 4, 2, 1, 1, 2, 2),
        (None, 1, 1, 0, 0, 0, 1, 0),
    ]
    check("feed_quality_by_site", expected, feed_articles=ITEMS)


def test_momentum_counts_missing_month_as_zero(check):
    days = ["2024-03-09", "2025-01-09", "2025-01-10", "2025-03-09", "junk"]
    expected = [
        (datetime(2024, 3, 1), "astronomy", 1, 1, 1, 1, 1 / 3, 0),
        (JANUARY, "astronomy", 2, 1, 1, 2, 2 / 3, 0),
        (MARCH, "astronomy", 1, 0.5, 1, 1, 1, 1),
        (MARCH, "", 1, 0.5, 1, 1, 1 / 3, 0),
    ]
    check(
        "topic_momentum",
        expected,
        feed_articles=feed(*[("nebula", day) for day in days], (None, "2025-03-31")),
    )


def test_topic_mix_deduplicates_ids_per_feed(check):
    dated_items = [
        {"id": 1, "summary": "nebula", "published_at": "2025-01-01"},
        {"published_at": "2025-06-01"},
    ]
    pages = [
        make_response(1, [*dated_items, {"id": 1}, {}]),
        make_response(2, [{"id": 1, "summary": "rocket"}], feed="blogs"),
    ]
    expected = [
        ("article", 2025, "astronomy", 1, 0.5),
        ("article", 2025, "", 1, 0.5),
        ("blog", None, "missions", 1, 1),
    ]
    check("topic_mix_by_feed", expected, feed_pages=pages)


def test_yearly_rank_allows_ties_and_compares_only_consecutive_years(check):
    days_by_site = {
        "A": ["2022-05-01", "2022-05-01T23:00:00Z", "2023-01-01", "2025-01-01"],
        "B": ["2022-01-01", "2023-01-01"],
    }
    articles = feed(
        *[("x", day, site) for site in days_by_site for day in days_by_site[site]],
        ("x", "2022-01-01", None),
        ("x", "", "A"),
    )
    expected = [
        (2022, "A", 2, 2 / 3, 1, 1, None),
        (2022, "B", 1, 1 / 3, 1, 2, None),
        (2025, "A", 1, 1, 1, 1, None),
    ]
    expected += [(2023, "A", 1, 0.5, 1, 1, 0), (2023, "B", 1, 0.5, 1, 1, 1)]
    check("source_rank_yearly", expected, feed_articles=articles)


def test_topic_profile(check):
    texts = [
        ("nebula", "A"),
        ("rocket", "A"),
        ("rocket", "B"),
        ("rocket", "B"),
        ("", "B"),
        ("nebula", None),
    ]
    expected = [
        ("A", "astronomy", 1, 0.5, 2, True),
        ("A", "missions", 1, 0.5, 2 / 3, False),
    ]
    articles = feed(*[(text, None, site) for text, site in texts])
    check(
        "source_topic_profile",
        [*expected, ("B", "missions", 2, 1, 4 / 3, True)],
        feed_articles=articles,
    )


def test_influence_rank_matches_headlines_within_168_hours_inclusive(check):
    publications = [
        ("A", "01T00:00:00Z"),
        ("B", "01T00:00:00Z"),
        ("B", "08T00:00:00Z"),
        ("B", "08T00:00:01Z"),
        ("A", "02"),
    ]
    articles = [
        item(n, n, site, f"2025-01-{day_time}", title=" NEWS " if n else "News")
        for n, (site, day_time) in enumerate(publications)
    ]
    # PageRank: B contributes its full score to A, and A contributes half to each, so b = 0.5 - 0.425 * b per iteration.
    score_b = 0.5 / 1.425 + (0.5 - 0.5 / 1.425) * 0.425**20
    check(
        "source_influence_rank",
        [("A", 2, 1 - score_b), ("B", 0, score_b)],
        feed_articles=articles,
    )


def test_author_profile(check):
    articles = [
        item(1, None, "A", "2025-01-01", ["Ana", "Ana", "", None], "rocket"),
        item(2, 2, None, "2025-03-01", ["Ana"], "nebula"),
        item(3, 3, None, "junk", ["ana"], None),
    ]
    expected = [
        ("Ana", 2, 1, 1, JANUARY, MARCH, "astronomy"),
        ("", 1, 1, 1, JANUARY, JANUARY, "missions"),
    ]
    check(
        "author_profile",
        [*expected, ("ana", 1, 0, 0, None, None, None)],
        feed_articles=articles,
    )


def test_name_variants(check):
    names = ["ana  li", "ana  li", "Ana Li", "Ana Li", " ANA\tLI", "Aná Li", " ", None]
    expected = [
        (name, "ana li", n, 3, "Ana Li")
        for name, n in [("ana  li", 2), ("Ana Li", 2), (" ANA\tLI", 1)]
    ]
    expected.append(("Aná Li", "aná li", 1, 1, "Aná Li"))
    check("author_name_variants", expected, feed_articles=[item(1, 1, names=names)])


def test_monthly_top_ten_entities_break_ties_by_name(check):
    letters = "ABCDEFGHIJK"
    articles = feed((" ".join(letters),), ("K K", "2025-01-31", None), ("A", "junk"))
    expected = [
        (JANUARY, "ORG", 1, "K", 2, 1),
        *[
            (JANUARY, "ORG", rank, term, 1, 1)
            for rank, term in enumerate(letters[:9], 2)
        ],
    ]
    check(
        "top_entities_monthly",
        expected,
        feed_articles=articles,
        gazetteer=[(term, "ORG") for term in letters],
    )


def test_entity_profile(check):
    articles = feed(
        ("Earth rocket Earth", "2025-01-01", None),
        ("Earth nebula", "2025-01-01"),
        ("NASA Kite", None),
    )
    expected = [
        ("Earth", "LOC", 3, 2, JANUARY, JANUARY, None, "astronomy"),
        ("NASA", "ORG", 1, 1, *[None] * 3, "science"),
    ]
    check("entity_profile", expected, feed_articles=articles)


def test_entity_bursts_use_eight_week_lookback(check):
    # Monday 6 January is eight weeks before Monday 3 March; Sunday 5 January falls in the ninth week back.
    baseline_articles = [("Earth Mars", "2025-01-06")] * 6 + [
        ("Mars", "2025-03-02"),
        ("Earth", "2025-01-05"),
    ]
    articles = feed(*baseline_articles, *[("Earth Mars", "2025-03-09T23:59:59Z")] * 3)
    expected = [
        ("Earth", "LOC", date(2025, 1, 6), 6, 1 / 8),
        ("Mars", "LOC", date(2025, 1, 6), 6, 0),
    ]
    check(
        "entity_bursts",
        [*expected, ("Earth", "LOC", date(2025, 3, 3), 3, 0.75)],
        feed_articles=articles,
    )


def test_story_threads_link_articles_within_48_hours_inclusive(check):
    linked = [
        ("NASA Kite", f"2025-01-0{day}", site)
        for day, site in [(5, "A"), (1, "B"), (3, None)]
    ]
    unlinked = [
        ("NASA Kite", "2025-01-07T00:00:01Z"),
        ("NASA Lark", "2025-01-03"),
        ("NASA Kite", None, None),
    ]
    expected = [
        (None, 0, 3, 2),
        (1, 0, 3, 2),
        (2, 0, 3, 2),
        (3, 3, 1, 1),
        (4, 4, 1, 1),
        (5, 5, 1, 0),
    ]
    check("story_threads", expected, feed_articles=feed(*linked, *unlinked))


def test_ranked_keywords(check):
    rare_idf = 1 + math.log(4 / 2)
    common_idf = 1 + math.log(4 / 3)
    rare_keyword_rows = [
        (None, rank, word, 1, 1, rare_idf)
        for rank, word in enumerate(["cycle", "new", "rocket", "star"], 2)
    ]
    expected = [
        (None, 1, "dust", 2, 2, 2 * common_idf),
        *rare_keyword_rows,
        (1, 1, "dust", 1, 2, common_idf),
    ]
    check(
        "ranked_keywords",
        expected,
        feed_articles=feed(
            ("Dust young star rocket new cycle dust",), ("dust told",), (None,)
        ),
    )


def test_rising_keywords_compare_with_previous_calendar_month(check):
    articles = feed(
        ("dust",),
        *[("dust", "2025-02-01")] * 3,
        (None, "2025-02-28"),
        *[("dust star", "2025-04-01")] * 3,
    )
    expected = [
        (FEBRUARY, 1, "dust", 3, 1, 0.75),
        (APRIL, 1, "dust", 3, 0, 1),
        (APRIL, 2, "star", 3, 0, 1),
    ]
    check("rising_keywords", expected, feed_articles=articles)


def test_topic_keywords_use_only_unambiguous_articles(check):
    articles = feed(
        ("nebula dust dust",), ("rocket Dust",), ("galaxy dust",), ("dust",)
    )
    expected = [
        ("astronomy", 1, "nebula", 1, 1, 1, True),
        ("missions", 1, "rocket", 1, 1, 1, True),
    ]
    expected += [
        (topic, 2, "dust", 1, 2, 0.5, False) for topic in ("astronomy", "missions")
    ]
    check("topic_keywords", expected, feed_articles=articles)


def test_lexicon_expansion_requires_five_articles_and_80_percent_share(check):
    texts = (
        ["nebula dust"] * 8
        + ["rocket dust"] * 2
        + ["dust cycle"] * 5
        + ["nebula review"] * 4
        + [
            "nebula rocket review",
        ]
    )
    expected = [("dust", "astronomy", 1, 8, 0.8), ("cycle", "astronomy", 2, 5, 1)]
    check("lexicon_expansion", expected, feed_articles=feed(*zip(texts)))


def test_term_usage(check):
    lexicon = [
        (1, "sky", term, None) for term in ("Star", "Star", "red star", "", "moon")
    ]
    expected = [("sky", "Star", 3, 2, 1, "stars"), ("sky", "red star", 0, 0, 1, None)]
    expected += [("sky", term, 0, 0, 0, None) for term in ("", "moon")]
    check(
        "lexicon_term_usage",
        expected,
        feed_articles=feed(("START a Red  star",), ("stars",)),
        topic_lexicon=lexicon,
    )


def test_topic_confusion_matrix(check):
    labelled_texts = [
        ("nasa", "science"),
        ("x", "science"),
        (None, "science"),
        ("x", "missions"),
        ("nasa", None),
    ]
    samples = [
        (n, bool(n % 2), text, category, None, None)
        for n, (text, category) in enumerate(labelled_texts)
    ]
    expected = [
        ("science", "science", 2, 1, 2 / 3, 2 / 3),
        ("science", "", 1, 0, 1 / 3, 1),
    ]
    check(
        "topic_confusion",
        [*expected, ("missions", "science", 1, 1, 1, 1 / 3)],
        annotated_summaries=samples,
    )


def test_gazetteer_accuracy_requires_exact_span_match(check):
    spans = [
        (0, 1, "ORG"),
        (0, 1, "ORG"),
        (1, 1, "LOC"),
        (5, 1, "GPE"),
        (None, 1, "ORG"),
        None,
    ]
    samples = [
        (1, False, "NASA Pacific Ocean Ken Ito Peru", None, None, spans),
        (2, True, "NASA", None, None, None),
    ]
    expected = [
        ("ORG", 1, 1, 1, 1, 1),
        ("LOC", 1, 1, 0, 0, 0),
        ("GPE", 1, 0, 0, None, 0),
        ("PERSON", 0, 1, 0, 0, None),
    ]
    check("gazetteer_accuracy", expected, annotated_summaries=samples)


def test_gazetteer_candidates_are_unmatched_capitalized_phrases(check):
    articles = feed(
        ("New Blue Origin NASA Zed, Blue  Origin",),
        ("Blue Origin saw ZED at NASA", None, None),
    )
    check("gazetteer_candidates", [("Blue Origin", 3, 2, 1)], feed_articles=articles)


def test_cube(check):
    articles = [
        item(1, 1, "A", names=["Ana", "Ana", "", None]),
        item(2, 2, "B"),
        item(3, 3, None),
    ]
    cells = [("Ana", "A", 2, 1, 1), ("", "A", 1, 1, 1), ("Ana", "B", 1, 1, 1)]
    cells += [
        ("Ana", None, 3, 1, 2),
        ("", None, 1, 1, 1),
        (None, "A", 3, 2, 1),
        (None, "B", 1, 1, 1),
        (None, None, 4, 2, 2),
    ]
    check(
        "star_cube",
        [
            (*cell[:2], topic, *cell[2:])
            for cell in cells
            for topic in ("science", None)
        ],
        feed_articles=articles,
    )


def test_top_author_share_denominator_includes_all_authors(check):
    articles = [
        item(1, 1, "A", names=list("KJIHGFEDCBA")),
        item(2, 2, "B", names=["K", None]),
    ]
    expected = [
        ("science", rank, name, 1, 1, 1 / 12)
        for rank, name in enumerate("ABCDEFGHI", 2)
    ]
    check(
        "top_authors_per_topic",
        [("science", 1, "K", 2, 2, 2 / 12), *expected],
        feed_articles=articles,
    )


def test_news_totals_include_unknown_authors_and_sites(check):
    expected = [(1, 2, 2, 1, 1, 5, 2), (2, 1, 3, 1, 5, 1, 5), (2, 2, 3, 3, 5, 5, 5)]
    expected += [(2, 3, 1, 1, 5, 2, 1), (3, 2, 3, 1, 2, 5, 5), (3, 3, 2, 1, 2, 2, 2)]
    check("fact_news_totals", expected, feed_articles=ITEMS)


def test_reverted_content_creates_new_version(check):
    original = item(1, None, names=["Ana", "Ben"])
    author_kwargs = {"names": ["Ana", "Ben"]}
    articles = [
        original,
        original,
        item(2, None, updated_at="later", **author_kwargs),
        item(3, None, None, names=["Ben", "Ana"]),
    ]
    v1_start, v2_start, v3_start = (
        START + timedelta(minutes=minutes) for minutes in (1, 3, 4)
    )
    changed_fields = "authors,news_site"
    expected = [
        (None, 1, 1, v1_start, v2_start, ""),
        (None, 2, 3, v2_start, v3_start, changed_fields),
        (None, 3, 4, v3_start, None, changed_fields),
    ]
    check(
        "article_versions",
        expected,
        feed_articles=[*articles, item(4, None, **author_kwargs)],
    )
