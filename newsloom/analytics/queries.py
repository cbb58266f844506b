"""Predefined reports. Each takes a session and a ``Dataset`` folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newsloom.analytics import (
    audits,
    authors,
    entities,
    keywords,
    sites,
    sketches,
    stories,
    trends,
)
from newsloom.analytics.search import InvertedIndex
from newsloom.dataset import Dataset
from newsloom.schemas import FEED_TYPES
from newsloom.sources.articles import bylines, filter_authored_articles
from newsloom.sources.feed import FeedPages, deduplicate_items
from newsloom.sources.landing import record_type
from newsloom.warehouse.history import to_history_rows
from newsloom.workspace import new_workspace, write_and_read


def trend_month_of_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return topic volume by month of year, aggregated across all years."""
    return trends.by_month_of_year(
        to_history_rows(Dataset(spark, folder).classified_bylines)
    )


def trend_calendar_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return topic coverage by calendar month."""
    return trends.by_calendar_month(
        to_history_rows(Dataset(spark, folder).classified_bylines)
    )


def topic_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Return each topic's monthly share, rank and change from previous months."""
    return trends.momentum(to_history_rows(Dataset(spark, folder).classified_bylines))


def topic_mix_by_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the topic distributions of articles, blogs and reports by year."""
    data = Dataset(spark, folder)
    feed = FeedPages.read(
        data.responses,
        *FEED_TYPES,
        fields="id bigint, summary string, published_at string",
    )
    return trends.topic_share_by_type(
        data.lexicon.classify(
            deduplicate_items(feed.items()).withColumn("type", record_type())
        )
    )


def active_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Rank news sites by byline count."""
    return sites.most_active(bylines(Dataset(spark, folder).articles))


def influential_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the sites in the site dimension by curated row count."""
    return sites.most_influential(bylines(Dataset(spark, folder).articles))


def source_rank_yearly(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's rank and share of articles by year."""
    return sites.yearly_ranks(Dataset(spark, folder).articles)


def source_topic_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each source's topic distribution with that of the overall feed."""
    data = Dataset(spark, folder)
    return sites.topic_profile(data.lexicon.classify(data.articles))


def source_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score source influence with PageRank, crediting the first publisher of each headline that others repeat."""
    return sites.compute_pagerank(Dataset(spark, folder).articles)


def author_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each author's article, site and co-author counts, active period and main topic."""
    data = Dataset(spark, folder)
    return authors.build_author_profiles(
        data.lexicon.classify(filter_authored_articles(data.articles))
    )


def author_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map author names that differ only in case or spacing to a canonical spelling."""
    return authors.name_variants(Dataset(spark, folder).articles)


def coauthor_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the connected components of the co-author graph."""
    return authors.coauthor_groups(Dataset(spark, folder).articles)


def top_entities_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten entities by article count for each month and label."""
    data = Dataset(spark, folder)
    return entities.top_by_month(data.articles, data.gazetteer)


def entity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entity's coverage statistics and the source that reported it first."""
    data = Dataset(spark, folder)
    return entities.build_entity_profiles(
        data.lexicon.classify(data.articles), data.gazetteer
    )


def entity_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Find weeks in which an entity's article count spikes above its trailing average."""
    data = Dataset(spark, folder)
    return entities.detect_bursts(data.articles, data.gazetteer)


def entity_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Return co-occurring entity pairs and their lift."""
    data = Dataset(spark, folder)
    return entities.CooccurrenceGraph(data.articles, data.gazetteer).frequent_pairs()


def entity_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each entity's centrality in the co-occurrence graph."""
    data = Dataset(spark, folder)
    return entities.CooccurrenceGraph(data.articles, data.gazetteer).centrality()


def entity_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities in the entity co-occurrence graph."""
    data = Dataset(spark, folder)
    return entities.CooccurrenceGraph(data.articles, data.gazetteer).communities()


def related_articles(spark: SparkSession, folder: str) -> DataFrame:
    """For each article, return up to three recent articles about the same entities."""
    data = Dataset(spark, folder)
    return stories.related_articles(data.articles, data.gazetteer)


def story_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster articles about the same company and product into story threads."""
    data = Dataset(spark, folder)
    return stories.cluster_stories(data.articles, data.gazetteer)


def ranked_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return each article's top five keywords by TF-IDF over the whole feed."""
    data = Dataset(spark, folder)
    return keywords.top_tfidf_keywords(data.articles, data.word_tags)


def rising_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's top twenty keywords by growth in share of articles."""
    data = Dataset(spark, folder)
    return keywords.rising(data.articles, data.word_tags)


def topic_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the twenty most representative keywords for each topic."""
    data = Dataset(spark, folder)
    return keywords.top_keywords_by_topic(data.articles, data.word_tags, data.lexicon)


def lexicon_expansion(spark: SparkSession, folder: str) -> DataFrame:
    """Propose new lexicon terms from topic-specific keywords over three iterations."""
    data = Dataset(spark, folder)
    return keywords.expand_lexicon(data.articles, data.word_tags, data.lexicon)


def topic_article_search(spark: SparkSession, folder: str) -> DataFrame:
    """Index the summaries, and retrieve the twenty most relevant articles for each topic's terms."""
    data = Dataset(spark, folder)
    index = InvertedIndex(spark, new_workspace(spark, "word_index"))
    index.build(data.articles)
    queries = data.table("topic_lexicon").select(
        col("category").alias("search"), col("term").alias("text")
    )
    return index.search(queries).withColumnRenamed("search", "category")


def lexicon_term_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count matches per lexicon term to identify terms that never match or mostly match inside unrelated words."""
    data = Dataset(spark, folder)
    return audits.term_usage(data.articles, data.lexicon)


def topic_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Build the confusion matrix of lexicon topics against editor labels."""
    data = Dataset(spark, folder)
    return audits.topic_confusion(data.samples, data.lexicon)


def gazetteer_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the gazetteer's precision and recall against editor annotations."""
    data = Dataset(spark, folder)
    return audits.gazetteer_accuracy(data.table("annotated_summaries"), data.gazetteer)


def gazetteer_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find unrecognised capitalised phrases that may be names missing from the gazetteer."""
    data = Dataset(spark, folder)
    return audits.find_gazetteer_candidates(
        data.articles, data.gazetteer, data.word_tags
    )


def review_sample(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible stratified sample of up to fifty articles per topic for editorial review."""
    data = Dataset(spark, folder)
    return audits.sample_per_topic(data.lexicon.classify(data.articles), seed=seed)


def approx_distinct_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct author and entity counts per topic and period from stored monthly sketches."""
    data = Dataset(spark, folder)
    monthly_sketches = sketches.monthly_reach(
        data.lexicon.classify(data.articles), data.gazetteer
    )
    return sketches.reach_by_period(
        write_and_read(monthly_sketches, new_workspace(spark, "monthly_reach"))
    )


def approx_top_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the feed's most frequent keywords using bounded memory."""
    data = Dataset(spark, folder)
    return sketches.frequent_keywords(data.articles, data.word_tags)


def approx_fetch_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate publication-to-fetch latency for each source."""
    return sketches.fetch_delays(Dataset(spark, folder).articles)


def approx_source_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the overlap in entity coverage for each pair of sources."""
    data = Dataset(spark, folder)
    return sketches.site_overlap(data.articles, data.gazetteer)


def similar_sources(spark: SparkSession, folder: str) -> DataFrame:
    """For each source, return the five sources with the most similar entity coverage."""
    data = Dataset(spark, folder)
    return sketches.similar_sites(data.articles, data.gazetteer)
