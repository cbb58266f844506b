"""Link and cluster articles by shared entities and publication time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lag,
    size,
    sort_array,
    unix_micros,
    when,
    xxhash64,
)

from newsloom.enrichment.gazetteer import Gazetteer
from newsloom.functions.times import floor_div, to_micros
from newsloom.operators.graph import connected_components
from newsloom.operators.neighbours import find_recent_neighbours
from newsloom.operators.partitioning import repartition_for_fan_out
from newsloom.sources.articles import filter_dated_articles
from newsloom.workspace import write_and_read


def _select_timestamped_summaries(articles: DataFrame) -> DataFrame:
    return filter_dated_articles(articles).select(
        "id", "ingest_seq", unix_micros("published_ts").alias("clock"), "summary"
    )


def related_articles(
    articles: DataFrame,
    gazetteer: Gazetteer,
    look_back: timedelta = timedelta(hours=72),
    top_k: int = 3,
) -> DataFrame:
    """Return each article's ``top_k`` most similar recent predecessors, by shared companies, people and places."""
    per_article = gazetteer.entities(_select_timestamped_summaries(articles)).groupBy(
        "id", col("ingest_seq").alias("key"), "clock"
    )
    entity_sets = per_article.agg(
        collect_list(xxhash64("term", "label")).alias("members")
    )
    entity_sets = write_and_read(entity_sets.filter(size("members") > 1))
    neighbours = find_recent_neighbours(entity_sets, look_back, top_k)
    id_lookup = entity_sets.select("key", "id")
    related = neighbours.join(id_lookup, "key").join(
        id_lookup.toDF("neighbour", "related_id"), "neighbour"
    )
    return related.select("id", "rank_no", "related_id", "n_shared", "jaccard")


def cluster_stories(
    articles: DataFrame, gazetteer: Gazetteer, max_gap: timedelta = timedelta(hours=48)
) -> DataFrame:
    """Cluster articles into stories, transitively linking those that share a company and a product within ``max_gap``.

    To avoid pairwise comparison, articles are bucketed into time slots of length ``max_gap``. Articles
    that mention the same companies and products in one slot are collapsed into a single graph node.
    """
    node_keys = ["companies", "products", "slot"]
    per_article = gazetteer.entities(
        _select_timestamped_summaries(articles), labels=("ORG", "PRODUCT")
    ).groupBy("id", "ingest_seq", "clock")
    companies, products = (
        sort_array(collect_list(when(col("label") == label, col("term"))))
        for label in ("ORG", "PRODUCT")
    )
    entity_sets = write_and_read(
        per_article.agg(companies.alias("companies"), products.alias("products"))
        .filter((size("companies") > 0) & (size("products") > 0))
        .withColumn("slot", floor_div("clock", to_micros(max_gap)))
    )
    nodes = write_and_read(
        entity_sets.groupBy(*node_keys).agg(
            F.min("ingest_seq").alias("node"),
            F.min("clock").alias("first"),
            F.max("clock").alias("last"),
        )
    )
    stories = nodes.join(
        connected_components(_build_story_edges(nodes, to_micros(max_gap))),
        "node",
        "left",
    )
    story_ids = entity_sets.join(stories, node_keys).select(
        "ingest_seq", coalesce("component", "node").alias("story")
    )

    all_articles = articles.select("id", "ingest_seq", "news_site").join(
        story_ids, "ingest_seq", "left"
    )
    members = write_and_read(
        all_articles.withColumn("story", coalesce("story", "ingest_seq"))
    )
    story_stats = members.groupBy("story").agg(
        F.min("ingest_seq").alias("thread_seq"),
        count("*").alias("thread_size"),
        count_distinct("news_site").alias("n_sites"),
    )
    return members.join(write_and_read(story_stats), "story").select(
        "id", "thread_seq", "thread_size", "n_sites"
    )


def _build_story_edges(nodes: DataFrame, max_gap_micros: int) -> DataFrame:
    """Link each node to the lowest node ID in its time slot, per company and product.

    If the gap to the previous slot's last article is at most ``max_gap_micros``, use that slot's lowest ID instead.
    """
    entity_keys = ["company", "product"]
    by_company = nodes.withColumn("company", explode("companies")).drop("companies")
    exploded = (
        repartition_for_fan_out(by_company, "node", "company")
        .withColumn("product", explode("products"))
        .drop("products")
    )
    slots = exploded.groupBy(*entity_keys, "slot").agg(
        F.min("node").alias("head"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        count("*").alias("n"),
    )
    slot_window = Window.partitionBy(*entity_keys).orderBy("slot")
    is_within_gap = col("first") - lag("last").over(slot_window) <= max_gap_micros
    anchor = when(is_within_gap, lag("head").over(slot_window)).when(
        col("n") > 1, col("head")
    )
    anchors = write_and_read(
        slots.select(*entity_keys, "slot", anchor.alias("a")).dropna()
    )
    return exploded.join(anchors, [*entity_keys, "slot"]).select(
        "a", col("node").alias("b")
    )
