"""Author profiles, name variants and co-authorship groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    min_by,
    mode,
    nullif,
    struct,
)

from newsloom.functions.text import name_key
from newsloom.operators.graph import connected_components
from newsloom.operators.pairs import to_bidirectional_edges, count_co_occurrences
from newsloom.sources.articles import author_names, bylines, with_publication_time
from newsloom.workspace import checkpoint


def build_author_profiles(classified: DataFrame) -> DataFrame:
    """Return each author's article, site and co-author counts, first and last publication times, and main topic."""
    names = array_distinct(author_names()).alias("names")
    articles = checkpoint(
        with_publication_time(classified).select(
            names, "news_site", "published_ts", "category"
        )
    )
    per_author = articles.withColumn("author_name", explode("names")).groupBy(
        "author_name"
    )
    author_stats = per_author.agg(
        count("*").alias("n_articles"),
        count_distinct("news_site").alias("n_sites"),
        F.min("published_ts").alias("first_published"),
        F.max("published_ts").alias("last_published"),
        mode(nullif("category", lit("")), deterministic=True).alias("main_category"),
    )
    coauthor_counts = (
        to_bidirectional_edges(count_co_occurrences(articles, "names"))
        .groupBy(col("source").alias("author_name"))
        .count()
    )
    return author_stats.join(coauthor_counts, "author_name", "left").select(
        "author_name",
        "n_articles",
        "n_sites",
        coalesce("count", lit(0)).alias("n_coauthors"),
        "first_published",
        "last_published",
        "main_category",
    )


def name_variants(articles: DataFrame) -> DataFrame:
    """Map each author name to its canonical spelling: the most frequent variant, ignoring case and spacing."""
    counts = bylines(articles).groupBy("author_name").agg(count("*").alias("n_rows"))
    variants = checkpoint(
        counts.withColumn("name_key", name_key("author_name"))
    ).filter(col("name_key") != "")
    canonical_names = variants.groupBy("name_key").agg(
        count("*").alias("n_spellings"),
        min_by("author_name", struct(-col("n_rows"), "author_name")).alias(
            "canonical_name"
        ),
    )
    return variants.join(canonical_names, "name_key").select(
        "author_name", "name_key", "n_rows", "n_spellings", "canonical_name"
    )


def coauthor_groups(articles: DataFrame) -> DataFrame:
    """Return each author's connected component in the co-author graph, with its lowest-sorting name and its size.

    Linking each author to the byline's lowest-sorting name gives the same components as linking all pairs.
    """
    names = articles.select(array_remove(author_names(), "").alias("names"))
    with_min_name = names.select(explode(array(array_min("names"))).alias("a"), "names")
    edges = checkpoint(
        with_min_name.select("a", explode("names").alias("b")).distinct()
    )
    nodes = (
        edges.select(col("b").alias("node"))
        .distinct()
        .join(connected_components(edges), "node", "left")
    )
    members = checkpoint(
        nodes.selectExpr(
            "node AS author_name", "coalesce(component, node) AS component"
        )
    )
    groups = members.groupBy("component").agg(
        F.min("author_name").alias("group_name"), count("*").alias("group_size")
    )
    return members.join(checkpoint(groups), "component").drop("component")
