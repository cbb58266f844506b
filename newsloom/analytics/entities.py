"""Coverage of companies, people and places. An entity is a (``term``, ``label``) pair from the gazetteer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    max_by,
    min_by,
    mode,
    struct,
    trunc,
    unix_date,
    when,
)

from newsloom.enrichment.gazetteer import Gazetteer
from newsloom.functions.expressions import pushdown_barrier
from newsloom.functions.times import month_start, utc_date
from newsloom.operators.graph import communities, pagerank
from newsloom.operators.pairs import to_bidirectional_edges, count_co_occurrences
from newsloom.operators.ranking import top_per_group, with_ordered_ids
from newsloom.sources.articles import filter_dated_articles, with_publication_time
from newsloom.workspace import write_and_read

ENTITY_KEY = ["term", "label"]


def top_by_month(
    articles: DataFrame, gazetteer: Gazetteer, top_n: int = 10
) -> DataFrame:
    """Return the top entities by article count for each month and label, with their distinct site counts."""
    texts = filter_dated_articles(articles).select(
        "id",
        "summary",
        "news_site",
        pushdown_barrier(month_start("published_ts")).alias("month"),
    )
    counts = (
        gazetteer.entities(texts)
        .groupBy("month", *ENTITY_KEY)
        .agg(
            count("*").alias("n_articles"), count_distinct("news_site").alias("n_sites")
        )
    )
    top = top_per_group(counts, ["month", "label"], "n_articles DESC, term", top_n)
    return top.select("month", "label", "rank_no", "term", "n_articles", "n_sites")


def build_entity_profiles(classified: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Return each entity's mention and article counts, first and last publication times, first site and main topic."""
    columns = ["id", "summary", "ingest_seq", "news_site", "published_ts", "category"]
    texts = with_publication_time(classified).select(columns)
    publication_order = when(
        col("published_ts").isNotNull(), struct("published_ts", "ingest_seq")
    )
    per_entity = gazetteer.entities(texts).groupBy(*ENTITY_KEY)
    return per_entity.agg(
        F.sum("n_mentions").alias("n_mentions"),
        count("*").alias("n_articles"),
        F.min("published_ts").alias("first_published"),
        F.max("published_ts").alias("last_published"),
        min_by("news_site", publication_order).alias("first_site"),
        mode("category", deterministic=True).alias("main_category"),
    )


def detect_bursts(
    articles: DataFrame,
    gazetteer: Gazetteer,
    lookback_weeks: int = 8,
    factor: int = 4,
    min_articles: int = 3,
) -> DataFrame:
    """Find weeks in which an entity's article count is at least ``factor`` times its trailing weekly average."""
    texts = filter_dated_articles(articles).select(
        "id",
        "summary",
        pushdown_barrier(trunc(utc_date("published_ts"), "week")).alias("week"),
    )
    counts = (
        gazetteer.entities(texts)
        .groupBy(*ENTITY_KEY, "week")
        .agg(count("*").alias("n_articles"))
    )
    lookback_window = (
        Window.partitionBy(*ENTITY_KEY)
        .orderBy(unix_date("week"))
        .rangeBetween(-7 * lookback_weeks, -1)
    )
    with_baseline = counts.withColumn(
        "baseline",
        coalesce(F.sum("n_articles").over(lookback_window), lit(0)) / lookback_weeks,
    )
    return with_baseline.filter(
        (col("n_articles") >= min_articles)
        & (col("n_articles") >= factor * col("baseline"))
    )


class CooccurrenceGraph:
    """Entity graph with an edge between entities mentioned in the same article.

    The graph has at most one node per gazetteer row, regardless of article count. Node IDs are assigned
    in name order, so pair generation and iterative algorithms shuffle integers instead of strings.
    """

    def __init__(self, articles: DataFrame, gazetteer: Gazetteer):
        self._articles = articles
        self._named = write_and_read(
            gazetteer.entities(articles.select("id", "summary")).select(
                "id", *ENTITY_KEY
            )
        )
        article_counts = self._named.groupBy(*ENTITY_KEY).agg(
            count("*").alias("n_articles")
        )
        self.nodes = with_ordered_ids(article_counts, ENTITY_KEY, "node")

    def _links(self, nodes: DataFrame, weight: str = "1") -> DataFrame:
        per_article = (
            self._named.join(nodes, ENTITY_KEY)
            .groupBy("id")
            .agg(collect_list("node").alias("nodes"))
        )
        return count_co_occurrences(per_article, "nodes", weight)

    def frequent_pairs(self, min_articles: int = 2) -> DataFrame:
        """Return co-occurring entity pairs and their ``lift``: the ratio of observed to expected co-occurrences."""
        frequent_nodes = self.nodes.filter(col("n_articles") >= min_articles)
        pairs = self._links(frequent_nodes).filter(col("weight") >= min_articles)
        for side in ("a", "b"):
            pairs = pairs.join(
                frequent_nodes.toDF(f"term_{side}", f"label_{side}", f"n_{side}", side),
                side,
            )
        lift = (
            f"double(weight) * {self._articles.count()} / (double(n_a) * n_b) AS lift"
        )
        return pairs.selectExpr(
            "term_a", "label_a", "term_b", "label_b", "weight AS n_articles", lift
        )

    def centrality(self) -> DataFrame:
        """Compute each entity's degree and PageRank, using shared article counts as edge weights."""
        edges = to_bidirectional_edges(write_and_read(self._links(self.nodes)))
        degrees = edges.groupBy(col("source").alias("node")).count()
        ranked = self.nodes.join(pagerank(self.nodes, edges), "node").join(
            degrees, "node", "left"
        )
        return ranked.select(
            *ENTITY_KEY, coalesce("count", lit(0)).alias("degree"), "score"
        )

    def communities(self) -> DataFrame:
        """Assign each entity to a community, named after the member with the most articles.

        Edge weights are normalised so an article contributes the same total weight to each of its entities,
        however many it mentions. This prevents long digests from merging unrelated communities.
        """
        # Use integer weights in millionths: integer sums are order-independent, so the result is deterministic.
        weight = "1000000 div (size(nodes) - 1) + 1"
        assignments = communities(write_and_read(self._links(self.nodes, weight)))
        members = self.nodes.join(assignments, "node", "left").withColumn(
            "community", coalesce("community", "node")
        )
        top_entity = max_by(struct(*ENTITY_KEY), struct("n_articles", -col("node")))
        community_stats = members.groupBy("community").agg(
            top_entity.alias("name"), count("*").alias("community_size")
        )
        return members.join(community_stats, "community").select(
            *ENTITY_KEY,
            "n_articles",
            col("name.term").alias("community_term"),
            col("name.label").alias("community_label"),
            "community_size",
        )
