"""Approximate analytics using mergeable, bounded-size sketches. Each task pre-aggregates before any shuffle."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_zip,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    posexplode_outer,
    regexp_replace,
    sequence,
    size,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from newsloom.enrichment.gazetteer import Gazetteer
from newsloom.enrichment.word_tags import WordTags
from newsloom.functions.expressions import pushdown_barrier
from newsloom.functions.times import floor_div, month_label
from newsloom.operators.pairs import TILE_SIZE
from newsloom.operators.partitioning import repartition_for_fan_out
from newsloom.operators.ranking import number_rows, top_per_group
from newsloom.schemas import ENTITY_COLUMNS
from newsloom.sources.articles import author_names, filter_dated_articles
from newsloom.workspace import checkpoint, write_and_read

# 2**14 buckets: at most 16 kB per sketch, and a standard error of 0.8%.
_HLL_LOG_BUCKETS = 14
# 2**12 retained hashes: 32 kB per sketch, exact up to that cardinality, and a standard error below 0.01 above it.
_THETA_LOG_ENTRIES = 12
_SITES_PER_BLOCK = 64


def monthly_reach(classified: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Count articles and build HyperLogLog sketches of their authors and entities per topic and month."""
    texts = filter_dated_articles(classified).select(
        "id",
        "summary",
        "category",
        month_label("published_ts").alias("month"),
        author_names().alias("authors"),
    )
    exploded_zip = posexplode_outer(
        arrays_zip(coalesce("authors", array()).alias("author"), "entities")
    )
    exploded = gazetteer.with_entities(texts).select("category", "month", exploded_zip)
    entity = col("col.entities")
    return exploded.groupBy("category", "month").agg(
        count_if(coalesce("pos", lit(0)) == 0).alias("n_articles"),
        _hll_sketch(col("col.author")).alias("authors"),
        _hll_sketch(when(entity["label"].isin(*ENTITY_COLUMNS), entity)).alias(
            "entities"
        ),
    )


def _hll_sketch(value: Column) -> Column:
    # Hash the value first, since the sketch ignores empty strings.
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _HLL_LOG_BUCKETS)


def reach_by_period(monthly_sketches: DataFrame) -> DataFrame:
    """Merge ``monthly_reach`` sketches to estimate distinct authors and entities per topic by month, year and 'all'."""
    periods = array("month", regexp_replace("month", r"-\d\d$", ""), lit("all"))
    per_period = monthly_sketches.withColumn("period", explode(periods)).groupBy(
        "category", "period"
    )
    return per_period.agg(
        F.sum("n_articles").alias("n_articles"),
        hll_sketch_estimate(hll_union_agg("authors")).alias("approx_authors"),
        hll_sketch_estimate(hll_union_agg("entities")).alias("approx_entities"),
    )


def frequent_keywords(
    articles: DataFrame, word_tags: WordTags, min_share: float = 0.002
) -> DataFrame:
    """Return every keyword with at least ``min_share`` of all occurrences, and none below half that share.

    A frequent-items sketch with m counters has an error of at most 3.5/m of the total. It is sized to keep
    the error under a quarter of ``min_share``, and the threshold is midway between the two shares.
    """
    top_k = math.ceil(2 / min_share)
    n_counters = math.ceil(20 / min_share)
    sketch = call_function("approx_top_k", col("word"), lit(top_k), lit(n_counters))
    summary = word_tags.occurrences(articles.select("summary")).agg(
        sketch.alias("top"), count("*").alias("total")
    )
    word_counts = summary.select(inline("top").alias("word", "approx_count"), "total")
    return word_counts.filter(col("approx_count") >= 0.75 * min_share * col("total"))


def fetch_delays(articles: DataFrame) -> DataFrame:
    """Compute the min, max, p50, p90 and p99 publication-to-fetch delay per site, in seconds."""
    delay = floor_div("unix_micros(fetched_at) - unix_micros(published_ts)", 1_000_000)
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "delay", [percent / 100 for percent in percentiles], accuracy=2_000
    )
    per_site = (
        filter_dated_articles(articles).withColumn("delay", delay).groupBy("news_site")
    )
    return per_site.agg(
        count("*").alias("n_articles"),
        F.min("delay").alias("min_delay"),
        F.max("delay").alias("max_delay"),
        *[quantiles[i].alias(f"p{percent}") for i, percent in enumerate(percentiles)],
    )


def _site_entities(articles: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    mentions = gazetteer.mentions(
        articles.filter(col("news_site").isNotNull()).select(
            "id", "summary", "news_site"
        )
    )
    entity_mentions = mentions.filter(col("label").isin(*ENTITY_COLUMNS))
    return entity_mentions.select(
        "news_site", xxhash64("term", "label").alias("entity")
    )


def _entity_sketch() -> Column:
    return theta_sketch_agg("entity", _THETA_LOG_ENTRIES).alias("sketch")


def _jaccard(a: str, b: str) -> Column:
    union = theta_union(a, b, _THETA_LOG_ENTRIES)
    # Restrict the intersection to the union's sample so that the errors of the two estimates are correlated.
    intersection = theta_intersection(theta_intersection(a, b), union)
    return (theta_sketch_estimate(intersection) / theta_sketch_estimate(union)).alias(
        "approx_jaccard"
    )


def similar_sites(
    articles: DataFrame,
    gazetteer: Gazetteer,
    top_k: int = 5,
    n_orders: int = 64,
    reach: int = 2,
) -> DataFrame:
    """Return each site's exact ``top_k`` neighbours by entity set similarity, breaking ties by site name.

    Neighbours share at least one entity, and ``approx_jaccard`` is their exact Jaccard similarity. LSH
    candidates give a lower bound on each site's k-th best score, and then every site that could meet
    that bound is scored. ``n_orders`` and ``reach`` therefore affect only performance, never the result.
    """
    site_entities = write_and_read(_site_entities(articles, gazetteer).distinct())
    with_counts = site_entities.join(
        write_and_read(site_entities.groupBy("entity").count()), "entity"
    )
    entities_by_frequency = expr(
        "sort_array(collect_list(struct(count, entity))).entity AS entities"
    )
    digest = expr("sha2(string(entities), 224)")
    sites = write_and_read(
        with_counts.groupBy("news_site")
        .agg(entities_by_frequency)
        .withColumn("coverage", digest)
    )

    # Sites with identical entity sets share one query, and only the first few by name can rank in the top k.
    # Keep one extra result to allow for the self-match.
    limit = top_k + 1
    order = "approx_jaccard DESC, similar_site"
    eligible_sites = write_and_read(
        top_per_group(sites, ["coverage"], "news_site", limit, "copy_no")
    )
    queries = eligible_sites.filter("copy_no = 1").select("coverage", "entities")
    candidates = eligible_sites.selectExpr(
        "news_site AS similar_site", "entities AS others"
    )

    def select_top_matches(pairs: DataFrame) -> DataFrame:
        scored = (
            repartition_for_fan_out(pairs.distinct(), "coverage", "similar_site")
            .join(queries, "coverage")
            .join(candidates, "similar_site")
            .withColumn(
                "n_shared",
                pushdown_barrier(size(array_intersect("entities", "others"))),
            )
            .withColumn(
                "approx_jaccard",
                expr("n_shared / (size(entities) + size(others) - n_shared)"),
            )
        )
        return top_per_group(
            scored.select("coverage", "similar_site", "approx_jaccard"),
            ["coverage"],
            order,
            limit,
        )

    cutoffs = select_top_matches(
        _lsh_candidates(eligible_sites, n_orders, reach)
    ).filter(col("rank_no") == limit)
    lower_bounds = write_and_read(
        cutoffs.selectExpr("coverage", "approx_jaccard AS floor")
    )
    with_bounds = queries.join(lower_bounds, "coverage", "left").fillna({"floor": 0.0})
    top_matches = write_and_read(
        select_top_matches(_prefix_filter_candidates(with_bounds, candidates)).drop(
            "rank_no"
        )
    )
    neighbours = (
        sites.select("news_site", "coverage")
        .join(top_matches, "coverage")
        .filter("news_site != similar_site")
    )
    ranked = top_per_group(neighbours, ["news_site"], order, top_k)
    return ranked.select("news_site", "rank_no", "similar_site", "approx_jaccard")


def _lsh_candidates(sites: DataFrame, n_orders: int, reach: int) -> DataFrame:
    """Pair each ``coverage`` with sites within ``reach`` positions in ``n_orders`` sorts by three MinHash values."""
    min_hash = (
        "seed -> array_min(transform(entities, entity -> xxhash64(entity, seed)))"
    )
    signature = f"transform(sequence(0, {n_orders + 1}), {min_hash}) AS signature"
    hashed = write_and_read(
        repartition_for_fan_out(sites, "news_site").selectExpr(
            "news_site", "coverage", signature
        )
    )
    replicated = hashed.selectExpr("*", f"explode(sequence(1, {n_orders})) AS order_no")
    keyed = replicated.selectExpr(
        "news_site", "coverage", "order_no", "slice(signature, order_no, 3) AS hashes"
    )
    numbered = number_rows(
        keyed, ["order_no", "hashes", xxhash64("news_site", "order_no")], "place"
    )
    neighbours = numbered.selectExpr(
        "news_site AS similar_site",
        "order_no",
        f"explode(sequence(place - {reach}, place + {reach})) AS place",
    )
    return numbered.join(neighbours, ["order_no", "place"]).select(
        "coverage", "similar_site"
    )


def _prefix_filter_candidates(queries: DataFrame, sites: DataFrame) -> DataFrame:
    """Pair each ``coverage`` with every site that shares an entity and could meet its similarity threshold, ``floor``.

    Entities are sorted by ascending frequency. The overlap of two lists is bounded by the shorter suffix
    starting at their first shared entity, so each query probes only its prefix and prunes lists that are
    too short or too long. Posting lists of frequent entities are salted into tiles to reduce join skew.
    """
    exploded = sites.selectExpr(
        "similar_site",
        "size(others) AS its_size",
        "posexplode(others) AS (its_pos, entity)",
    )
    tile_counts = write_and_read(
        exploded.groupBy("entity").agg(ceil(count("*") / TILE_SIZE).alias("n_tiles"))
    )
    postings = exploded.join(tile_counts, "entity").withColumn(
        "tile", expr("pmod(xxhash64(similar_site), n_tiles)")
    )
    probes = (
        queries.selectExpr(
            "coverage",
            "floor",
            "size(entities) AS size",
            "posexplode(entities) AS (pos, entity)",
        )
        .filter("(size - pos) / size >= floor")
        .join(tile_counts, "entity")
        .withColumn("tile", expr("explode(sequence(0L, n_tiles - 1))"))
    )
    return (
        repartition_for_fan_out(probes, "entity", "tile")
        .join(repartition_for_fan_out(postings, "entity", "tile"), ["entity", "tile"])
        .withColumn("most_shared", expr("least(size - pos, its_size - its_pos)"))
        .filter("most_shared / (size + its_size - most_shared) >= floor")
        .select("coverage", "similar_site")
    )


def site_overlap(
    articles: DataFrame, gazetteer: Gazetteer, sites_per_block: int = _SITES_PER_BLOCK
) -> DataFrame:
    """Estimate the Jaccard similarity between the entity sets of every pair of sites.

    Each site is first aggregated into one theta sketch, so only the output is quadratic in the number of
    sites. The similarity matrix is computed in blocks. For more than a few thousand sites, use ``similar_sites``.
    """
    sketches = checkpoint(
        _site_entities(articles, gazetteer).groupBy("news_site").agg(_entity_sketch())
    )
    n_blocks = sketches.count() // sites_per_block + 1

    def build_join_side(side: str, other_side: str) -> DataFrame:
        replicated = sketches.select(
            col("news_site").alias(f"site_{side}"),
            col("sketch").alias(side),
            pmod(F.hash("news_site"), lit(n_blocks)).alias(f"block_{side}"),
            explode(sequence(lit(0), lit(n_blocks - 1))).alias(f"block_{other_side}"),
        )
        return repartition_for_fan_out(replicated, "block_a", "block_b")

    pairs = build_join_side("a", "b").join(
        build_join_side("b", "a").hint("shuffle_hash"), ["block_a", "block_b"]
    )
    return pairs.filter(col("site_a") < col("site_b")).select(
        "site_a", "site_b", _jaccard("a", "b")
    )
