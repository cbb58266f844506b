"""Tests for sketches, sampling and community detection against exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import duckdb
import pyarrow.parquet as pq
import pytest

from newsloom.analytics import queries
from newsloom.analytics.audits import sample_per_topic
from newsloom.analytics.search import InvertedIndex
from newsloom.analytics.sketches import frequent_keywords, similar_sites, site_overlap
from newsloom.enrichment.gazetteer import Gazetteer
from newsloom.enrichment.word_tags import WordTags
from newsloom.schemas import TABLE_SCHEMAS
from tests import small_feed
from tests.helpers import as_multiset, data_files, frame, records, rows, run_library_sql


@pytest.fixture(scope="module")
def articles(database):
    """Return article records with their category and set of named entities."""
    entities = defaultdict(set)
    for row in records(run_library_sql(database, "named_entities")):
        entities[row["id"]].add((row["term"], row["label"]))
    return [
        {**row, "entities": entities[row["id"]]}
        for row in records(run_library_sql(database, "classified_articles"))
    ]


def test_approx_distinct_reach_is_within_five_percent(spark, folder, articles):
    groups = defaultdict(list)
    for article in articles:
        if published_ts := article["published_ts"]:
            for period in (
                published_ts.isoformat()[:7],
                published_ts.isoformat()[:4],
                "all",
            ):
                groups[article["category"], period].append(article)
    result = rows(queries.approx_distinct_reach(spark, folder))
    assert as_multiset([row[:3] for row in result]) == as_multiset(
        [(*key, len(group)) for key, group in groups.items()]
    )
    for category, period, _, *estimates in result:
        group = groups[category, period]
        authors = {
            entry["name"]
            for article in group
            for entry in article["authors"] or []
            if entry
        } - {None}
        for estimate, distinct in zip(
            estimates,
            [authors, set().union(*(article["entities"] for article in group))],
        ):
            assert abs(estimate - len(distinct)) <= (
                max(2, 0.05 * len(distinct)) if distinct else 0
            )


def assert_frequent_word_estimates(result, counts):
    total = counts.total()
    estimates = {word: estimate for word, estimate, _ in result}
    assert {row[2] for row in result} == {total}
    assert {word for word, n in counts.items() if n >= 0.002 * total} <= set(estimates)
    assert all(
        counts[word] >= 0.001 * total and abs(n - counts[word]) <= 0.0005 * total
        for word, n in estimates.items()
    )


def test_approx_top_keywords_are_within_error_bounds(spark, folder, database):
    counts = Counter()
    for word, occurrences in rows(
        run_library_sql(database, "article_words").select(["word", "tf"])
    ):
        counts[word] += occurrences
    assert_frequent_word_estimates(
        rows(queries.approx_top_keywords(spark, folder)), counts
    )


def test_frequent_keywords_when_cardinality_exceeds_sketch_capacity(spark):
    words = [f"w{i}" for i in range(60_000)] + [
        f"w{i}" for i in range(300) for _ in range(i)
    ]
    tags = WordTags(
        spark.range(60_000).selectExpr("'w' || id AS word", "'NOUN' AS tag")
    )
    assert_frequent_word_estimates(
        rows(
            frequent_keywords(
                frame(spark, "summary string", [(" ".join(words),)]), tags
            )
        ),
        Counter(words),
    )


def test_fetch_delay_quantiles_are_within_rank_error_bounds(spark, folder, articles):
    delays = defaultdict(list)
    for article in articles:
        if article["published_ts"]:
            delay = article["fetched_at"] - article["published_ts"]
            delays[article["news_site"]].append(delay // timedelta(seconds=1))
    result = rows(queries.approx_fetch_delay(spark, folder))
    assert as_multiset([row[:4] for row in result]) == as_multiset(
        [(site, len(d), min(d), max(d)) for site, d in delays.items()]
    )
    for site, n, _, _, *estimates in result:
        sorted_delays = sorted(delays[site])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert bisect_right(sorted_delays, estimate) / n >= quantile - 0.005
            assert bisect_left(sorted_delays, estimate) / n <= quantile + 0.005


def entities_by_site(articles):
    site_entities = defaultdict(set)
    for article in articles:
        if article["news_site"] is not None and article["entities"]:
            site_entities[article["news_site"]] |= article["entities"]
    return site_entities


def test_similar_sources_recall_is_at_least_ninety_percent(spark, folder, articles):
    site_entities = entities_by_site(articles)
    result = rows(queries.similar_sources(spark, folder))
    n_expected = 0
    n_hits = 0
    for site, entities in site_entities.items():
        exact_scores = {
            other: len(entities & other_entities) / len(entities | other_entities)
            for other, other_entities in site_entities.items()
            if other != site and entities & other_entities
        }
        top_scores = sorted(exact_scores.values())[-5:]
        n_expected += len(top_scores)
        n_hits += sum(
            exact_scores[other] >= top_scores[0]
            for query_site, _, other, _ in result
            if query_site == site
        )
    assert n_hits >= 0.9 * n_expected


def rank_similar_sites(site_entities):
    for site, entities in site_entities.items():
        neg_scores = [
            (-len(entities & other_entities) / len(entities | other_entities), other)
            for other, other_entities in site_entities.items()
            if other != site
        ]
        yield from (
            (site, rank, other, -neg_score)
            for rank, (neg_score, other) in enumerate(sorted(neg_scores)[:5], 1)
            if neg_score
        )


def test_similar_sources_match_brute_force_on_largest_sample(spark, data_root):
    site_entities = defaultdict(set)
    with duckdb.connect() as database:
        for table in TABLE_SCHEMAS:
            database.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_root}/sf0.1/{table}.parquet'"
            )
        site_by_article_id = dict(
            rows(run_library_sql(database, "articles").select(["id", "news_site"]))
        )
        for id, *entity in rows(
            run_library_sql(database, "named_entities").select(["id", "term", "label"])
        ):
            site_entities[site_by_article_id[id]].add(tuple(entity))
    site_entities.pop(None, None)
    assert sorted(rows(queries.similar_sources(spark, f"{data_root}/sf0.1"))) == sorted(
        rank_similar_sites(site_entities)
    )


@pytest.mark.parametrize("n_orders", [1, 64])
def test_similar_sites_are_exact_with_duplicates_ties_and_entity_skew(spark, n_orders):
    rng = random.Random(0)
    site_entities = {
        f"site {n}": {0, *rng.sample(range(1, 40), rng.randrange(8))}
        for n in range(300)
    }
    site_entities |= {f"copy {n}": {1, 2, 3} for n in range(20)} | {
        "alone": {40},
        "one": {41},
        "two": {41, 42},
    }
    feed_rows = [
        (id, site, " ".join(f"N{n}" for n in entity_ids))
        for id, (site, entity_ids) in enumerate(site_entities.items())
    ]
    feed_df = frame(spark, "id bigint, news_site string, summary string", feed_rows)
    gazetteer = Gazetteer(
        spark.range(43).selectExpr("'N' || id AS term", "'ORG' AS label")
    )
    assert sorted(rows(similar_sites(feed_df, gazetteer, n_orders=n_orders))) == sorted(
        rank_similar_sites(site_entities)
    )


def test_site_overlap_estimates_jaccard_for_every_pair(spark, folder, articles):
    pairs = combinations(sorted(entities_by_site(articles).items()), 2)
    exact_scores = [
        (a, b, len(entities_a & entities_b) / len(entities_a | entities_b))
        for (a, entities_a), (b, entities_b) in pairs
    ]
    expected = [
        (a, b, pytest.approx(jaccard, abs=0.03)) for a, b, jaccard in exact_scores
    ]
    assert sorted(rows(queries.approx_source_overlap(spark, folder))) == expected


def test_site_overlap_when_cardinality_exceeds_sketch_capacity(spark):
    site_entities = {
        "a": range(20_000),
        "b": range(19_999, -1, -1),
        "c": range(10_000, 30_000),
    }
    feed_rows = [
        (site, " ".join(f"N{n}" for n in entity_ids[offset::7]))
        for site, entity_ids in site_entities.items()
        for offset in range(7)
    ]
    feed_df = frame(
        spark,
        "id bigint, news_site string, summary string",
        [(id, *row) for id, row in enumerate(feed_rows)],
    )
    gazetteer = Gazetteer(
        spark.range(30_000).selectExpr("'N' || id AS term", "'ORG' AS label")
    )
    one_third = pytest.approx(1 / 3, abs=0.03)
    result_df = site_overlap(feed_df, gazetteer, sites_per_block=1)
    assert sorted(rows(result_df)) == [
        ("a", "b", 1),
        ("a", "c", one_third),
        ("b", "c", one_third),
    ]


def test_review_sample_has_up_to_fifty_articles_per_topic(spark, folder, articles):
    topic_counts = Counter(article["category"] for article in articles)
    topic_by_id = {a["id"]: a["category"] for a in articles}
    result = rows(queries.review_sample(spark, folder))
    assert as_multiset(
        [(category, pick_no, n, weight) for category, pick_no, _, n, weight in result]
    ) == as_multiset(
        [
            (category, i + 1, n, n / min(n, 50))
            for category, n in topic_counts.items()
            for i in range(min(n, 50))
        ]
    )
    assert len({row[2] for row in result}) == len(result) and all(
        topic_by_id[row[2]] == row[0] for row in result
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    feed_df = spark.range(4_000).selectExpr("id", "'topic' AS category")
    sample = as_multiset(sample_per_topic(feed_df, 400))
    assert (
        sample
        == as_multiset(sample_per_topic(feed_df.repartition(3), 400))
        != as_multiset(sample_per_topic(feed_df, 400, seed=1))
    )
    assert all(
        70 <= n <= 130 for n in Counter(row[2] // 1_000 for row in sample).values()
    )


def test_entity_communities_meet_modularity_threshold(spark, folder, articles):
    result = rows(queries.entity_communities(spark, folder))
    community_by_entity = {row[:2]: row[3:5] for row in result}
    sizes = Counter(community_by_entity.values())
    assert sorted(row[:2] for row in result) == sorted(
        set().union(*(article["entities"] for article in articles))
    )
    assert all(
        sizes[row[3:5]] == row[5] and community_by_entity[row[3:5]] == row[3:5]
        for row in result
    )

    internal_weight, volumes = 0, Counter()
    for article in articles:
        if (n_entities := len(article["entities"])) > 1:
            community_counts = Counter(
                community_by_entity[entity] for entity in article["entities"]
            )
            internal_weight += sum(n * (n - 1) for n in community_counts.values()) / (
                n_entities - 1
            )
            volumes += community_counts
    modularity = internal_weight / volumes.total() - sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )
    assert modularity >= 0.4


def test_stored_index_returns_same_results_for_short_and_long_queries(spark, tmp_path):
    InvertedIndex(spark, str(tmp_path)).build(small_feed.items(spark))
    padding = " ".join(f"absent{i}" for i in range(1_500))

    def search(text):
        queries_df = frame(spark, "search string, text string", [("sky", text)])
        return sorted(rows(InvertedIndex(spark, str(tmp_path)).search(queries_df)))

    short_results = search("Galaxy, telescope!")
    long_results = search(f"telescope galaxy galaxy {padding}")
    assert [id for _, _, id, _ in short_results] == [
        2,
        1,
    ] and short_results == long_results


def test_postings_per_index_task_stay_bounded_as_corpus_grows(spark, tmp_path):
    queries_df = frame(spark, "search string, text string", [("sky", "star 7")])
    for n_articles in (1_000, 4_000):
        articles_df = spark.range(n_articles).selectExpr(
            "id", "id AS ingest_seq", "'Star, star ' || id % 10 AS summary"
        )
        index = InvertedIndex(spark, f"{tmp_path}/{n_articles}", bytes_per_task=2_400)
        index.build(articles_df)
        postings_per_file = [
            pq.read_metadata(path).num_rows for path in data_files(index.folder)
        ]
        assert (
            sum(postings_per_file) == 3 * n_articles
            and max(postings_per_file) < 3 * 250
        )
        assert sorted(rows(index.search(queries_df, 3).select("rank_no", "id"))) == [
            (1, 7),
            (2, 17),
            (3, 27),
        ]
