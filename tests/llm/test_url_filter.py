"""Tests for URL filtering rules. All URLs are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsloom.llm.queries import URL_RULES
from newsloom.llm.url_filter import (
    VERDICTS,
    RuleTrie,
    filter_allowed_pages,
    apply_url_rules,
)
from tests.helpers import as_multiset, frame, rows
from tests.llm.corpus import with_conflicting_columns

hosts = st.text("ab.", max_size=4)
paths = st.just("") | st.text("ab/", max_size=4).map("/".__add__)

URL_CASES = [
    (
        "https://WWW.Example.ORG/en/1291/?q=/es/",
        "www.example.org",
        "/en/1291/",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/2#/en/1", "example.org", "/en/2", "org/", "allow"),
    ("http://example.org/es", "example.org", "/es", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
    ("x://É.com/de/a\nb://c", "É.com", "/de/a\nb://c", "com/de/", "block"),
    (
        "x://" + "a." * 50_000 + "com/de/",
        "a." * 50_000 + "com",
        "/de/",
        "com/de/",
        "block",
    ),
    ("example.com/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@settings(max_examples=500, deadline=None)
@given(
    rules=st.lists(st.tuples(hosts, paths, st.sampled_from(VERDICTS)), max_size=25),
    host=hosts,
    path=paths,
)
def test_trie_lookup_matches_linear_scan(rules, host, path):
    matches = [
        (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
        for rule_host, rule_path, verdict in rules
        if (not rule_host or f".{host}".endswith(f".{rule_host}"))
        and path.startswith(rule_path)
    ]
    trie = RuleTrie(
        (verdict, rule_host + rule_path) for rule_host, rule_path, verdict in rules
    )
    assert trie.longest(host, path) == (max(matches)[2:] if matches else None)


def test_parses_and_filters_edge_case_urls(spark):
    pages_df = with_conflicting_columns(
        frame(spark, "url string", [row[:1] for row in URL_CASES]), "host", "Verdict"
    )
    assert (
        rows(
            apply_url_rules(pages_df, URL_RULES).select(
                "url", "host", "path", "rule", "verdict"
            )
        )
        == URL_CASES
    )
    allowed_df = filter_allowed_pages(pages_df, URL_RULES, default="block")
    assert allowed_df.columns == pages_df.columns
    assert rows(allowed_df.select("url", "Verdict")) == [
        (row[0], "mine") for row in URL_CASES if row[3] == "org/"
    ]


def test_rules_split_across_tries_produce_same_verdicts(spark):
    pages_df = frame(spark, "url string", [row[:1] for row in URL_CASES])
    assert as_multiset(
        apply_url_rules(
            pages_df, [*URL_RULES[::-1], ("allow", "com/de/")], max_rule_bytes=20
        )
    ) == as_multiset(URL_CASES)


def test_empty_rules_use_default_and_unknown_verdict_raises(spark):
    pages_df = frame(spark, "url string", [("http://a.example/",)])
    assert rows(apply_url_rules(pages_df, [], default="block").drop("url")) == [
        ("a.example", "/", None, "block")
    ]
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(pages_df, [("deny", "org/")])
