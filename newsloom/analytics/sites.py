"""News site rankings and profiles. Site names are case- and whitespace-sensitive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    lower,
    nullif,
    row_number,
    struct,
    trim,
    unix_micros,
    when,
    year,
)

from newsloom.functions.expressions import constant
from newsloom.functions.times import to_micros, utc_date
from newsloom.operators.graph import pagerank
from newsloom.operators.ranking import number_rows, with_ordered_ids
from newsloom.sources.articles import filter_dated_articles, with_publication_time
from newsloom.workspace import checkpoint, run_concurrently, write_and_read


def _rank_by_count(counts: DataFrame, count_col: str) -> DataFrame:
    return number_rows(counts, [desc(count_col), "news_site"]).withColumn(
        "row_no", col("row_no").cast("int")
    )


def most_active(df: DataFrame) -> DataFrame:
    """Rank all sites, including the null site, by descending row count."""
    return _rank_by_count(df.groupBy("news_site").count(), "count")


def most_influential(df: DataFrame, site_dim: DataFrame | None = None) -> DataFrame:
    """Rank the non-null sites in the site dimension by descending row count.

    If ``site_dim`` is omitted, the sites in ``df`` get the IDs that a dimension rebuild would assign.
    """
    counts = df.groupBy("news_site").agg(count("*").alias("count_sources"))
    with_site_id = (
        number_rows(counts, ["news_site"], "site_id")
        if site_dim is None
        else counts.join(site_dim, "news_site")
    )
    non_null_sites = with_site_id.filter(col("news_site").isNotNull())
    return _rank_by_count(
        non_null_sites.select("news_site", col("site_id").cast("int"), "count_sources"),
        "count_sources",
    )


def yearly_ranks(articles: DataFrame) -> DataFrame:
    """Return article count, share, active days, rank and year-over-year rank gain for each year and site."""
    dated_articles = (
        filter_dated_articles(articles)
        .filter(col("news_site").isNotNull())
        .withColumn("day", utc_date("published_ts"))
    )
    per_site = dated_articles.groupBy(year("day").alias("year"), "news_site").agg(
        count("*").alias("n_articles"),
        count_distinct("day").cast("int").alias("active_days"),
    )
    counts = checkpoint(per_site)
    # Sites with equal article counts share a rank, so only the few distinct counts per year need sorting.
    count_histogram = counts.groupBy("year", "n_articles").agg(
        count("*").alias("n_sites")
    )
    rank_lookup = count_histogram.selectExpr(
        "year",
        "n_articles",
        "n_articles / sum(n_articles * n_sites) OVER (PARTITION BY year) AS share",
        "int(sum(n_sites) OVER (PARTITION BY year ORDER BY n_articles DESC) - n_sites + 1) AS year_rank",
    )
    ranked = counts.join(rank_lookup, ["year", "n_articles"]).select(
        "year", "news_site", "n_articles", "share", "active_days", "year_rank"
    )
    prev_year_window = (
        Window.partitionBy("news_site").orderBy("year").rangeBetween(-1, -1)
    )
    return ranked.withColumn(
        "rank_gain", F.max("year_rank").over(prev_year_window) - col("year_rank")
    )


def topic_profile(classified: DataFrame) -> DataFrame:
    """Compute each topic's share of each site's articles and its ``lift`` over the feed-wide share."""
    valid_articles = classified.filter(
        col("news_site").isNotNull() & (col("category") != "")
    )
    counts = checkpoint(
        valid_articles.groupBy("news_site", "category").agg(
            count("*").alias("n_articles")
        )
    )
    topic_totals = dict(counts.groupBy("category").sum("n_articles").collect())
    overall_shares = constant(
        {topic: n / sum(topic_totals.values()) for topic, n in topic_totals.items()},
        "map<string, double>",
    )
    site_window = Window.partitionBy("news_site")
    site_share = col("n_articles") / F.sum("n_articles").over(site_window)
    return counts.withColumns(
        {
            "site_share": site_share,
            "lift": site_share / overall_shares[col("category")],
            "is_main": row_number().over(
                site_window.orderBy(desc("n_articles"), "category")
            )
            == 1,
        }
    )


def compute_pagerank(
    articles: DataFrame, max_repost_delay: timedelta = timedelta(hours=168)
) -> DataFrame:
    """Compute site PageRank, treating each reposted headline as a link to the site that published it first.

    Each repost is compared only with the headline's earliest article, so the cost of a common headline
    is linear in its article count.
    """
    published_micros = unix_micros("published_ts")
    headline = when(published_micros.isNotNull(), nullif(trim(lower("title")), lit("")))
    articles_with_site = with_publication_time(articles).filter(
        col("news_site").isNotNull()
    )
    headlines = write_and_read(
        articles_with_site.select(
            headline.alias("headline"),
            published_micros.alias("published"),
            "ingest_seq",
            "news_site",
        )
    )
    origin = F.min(struct("published", "ingest_seq", "news_site"))
    origins = (
        headlines.dropna(subset="headline")
        .groupBy("headline")
        .agg(origin.alias("origin"), count("*").alias("n"))
    )
    nodes, duplicate_headlines = run_concurrently(
        articles.sparkSession,
        lambda: with_ordered_ids(
            headlines.select("news_site").distinct(), ["news_site"], "node"
        ),
        lambda: write_and_read(origins.filter(col("n") > 1)),
    )
    reposts = headlines.join(duplicate_headlines, "headline").filter(
        (col("news_site") != col("origin.news_site"))
        & (col("published") - col("origin.published") <= to_micros(max_repost_delay))
    )
    repost_counts = reposts.groupBy(
        "news_site", col("origin.news_site").alias("followed")
    ).agg(count("*").alias("weight"))
    source_nodes = nodes.toDF("news_site", "source")
    target_nodes = nodes.toDF("followed", "target")
    with_node_ids = repost_counts.join(source_nodes, "news_site").join(
        target_nodes, "followed"
    )
    edges = write_and_read(with_node_ids.select("source", "target", "weight"))
    weighted_in_degrees = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("n_followed")
    )
    ranked = nodes.join(pagerank(nodes, edges), "node").join(
        weighted_in_degrees, "node", "left"
    )
    return ranked.select(
        "news_site", coalesce("n_followed", lit(0)).alias("n_followed"), "score"
    )
