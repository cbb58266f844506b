"""Accuracy and coverage audits for the enrichment dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    dense_rank,
    expr,
    inline,
    least,
    lit,
    lower,
    row_number,
    some,
    sort_array,
    struct,
    try_divide,
    when,
)

from newsloom.enrichment.gazetteer import Gazetteer
from newsloom.enrichment.phrases import PhraseIndex, explode_tokens
from newsloom.enrichment.topics import TopicLexicon
from newsloom.enrichment.word_tags import WordTags
from newsloom.functions.text import lower_tokens
from newsloom.operators.joins import LookupTable
from newsloom.operators.ranking import top_per_group
from newsloom.workspace import checkpoint


def term_usage(articles: DataFrame, lexicon: TopicLexicon) -> DataFrame:
    """Count substring and whole-term matches per lexicon term, and find the most frequent other token containing it."""
    texts = articles.select("id", "summary")
    article_hits = lexicon.hosts(texts).groupBy("id", "needle", "token").count()
    is_first_in_article = (
        row_number().over(Window.partitionBy("id", "needle").orderBy("token")) == 1
    )
    token_hits = (
        article_hits.withColumn("first", is_first_in_article)
        .groupBy("needle", "token")
        .agg(F.sum("count").alias("hits"), count_if("first").alias("articles"))
    )
    partial_match_key = when(
        col("token") != col("needle"), struct(-col("hits"), "token")
    )
    substring_stats = token_hits.groupBy("needle").agg(
        F.sum("hits").alias("substring_hits"),
        F.sum("articles").alias("n_articles"),
        F.min(partial_match_key)["token"].alias("top_host"),
    )

    index = PhraseIndex(LookupTable(lexicon.entries.select("term")), lower_tokens)
    whole_term_hits = (
        index.match(explode_tokens(texts, lower_tokens))
        .groupBy("term")
        .agg(count("*").alias("whole_hits"))
    )

    terms = lexicon.entries.select(
        "category", "term", lower("term").alias("needle")
    ).distinct()
    usage = (
        terms.join(substring_stats, "needle", "left")
        .join(whole_term_hits, "term", "left")
        .fillna(0)
    )
    return usage.select(
        "category", "term", "substring_hits", "n_articles", "whole_hits", "top_host"
    )


def topic_confusion(samples: DataFrame, lexicon: TopicLexicon) -> DataFrame:
    """Build the confusion matrix of editor vs. lexicon topics. On the diagonal, the shares are recall and precision."""
    labelled = samples.select(
        "summary", col("category").alias("editor_category")
    ).dropna(subset="editor_category")
    confusion_counts = (
        lexicon.classify(labelled)
        .groupBy("editor_category", col("category").alias("rule_category"))
        .agg(
            count("*").alias("n"),
            count_if(col("decided_by") == "default").alias("n_default"),
        )
    )
    return confusion_counts.selectExpr(
        "*",
        "n / sum(n) OVER (PARTITION BY editor_category) AS editor_share",
        "n / sum(n) OVER (PARTITION BY rule_category) AS rule_share",
    )


def span_accuracy(samples: DataFrame, predicted: DataFrame) -> DataFrame:
    """Compute per-label precision and recall of ``predicted`` spans against the annotations in ``samples``.

    A span is correct only if its sample, position, length and label all match.
    """
    span_key = ["sample_id", "start_pos", "n_tokens", "label"]
    annotated = samples.select("sample_id", inline("spans")).dropna()
    combined = annotated.withColumn("marked", lit(True)).unionByName(
        predicted.select(*span_key, lit(False).alias("marked"))
    )
    spans = combined.groupBy(*span_key).agg(
        some("marked").alias("marked"), some(~col("marked")).alias("found")
    )
    counts = spans.groupBy("label").agg(
        count_if("marked").alias("n_marked"),
        count_if("found").alias("n_found"),
        count_if(col("marked") & col("found")).alias("n_correct"),
    )
    return counts.withColumns(
        {
            "precision": try_divide("n_correct", "n_found"),
            "recall": try_divide("n_correct", "n_marked"),
        }
    )


def gazetteer_accuracy(samples: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Compute ``span_accuracy`` for gazetteer mentions on the samples that have span annotations."""
    labelled = samples.filter(col("spans").isNotNull())
    return span_accuracy(
        labelled,
        gazetteer.mentions(labelled.select("sample_id", "summary"), "sample_id"),
    )


def find_gazetteer_candidates(
    articles: DataFrame,
    gazetteer: Gazetteer,
    word_tags: WordTags,
    min_articles: int = 2,
) -> DataFrame:
    """Find candidate names: runs of capitalised tokens with no gazetteer match and no word tag other than PROPN."""
    article_cols = ["id", "news_site"]
    position_window = Window.partitionBy("id").orderBy("pos")
    tokens = gazetteer.index.match(
        explode_tokens(articles.select(*article_cols, "summary")), "left"
    ).select(
        *article_cols,
        "pos",
        when(col("token").rlike(r"\A\p{Lu}"), col("token")).alias("token"),
        when(col("term").isNotNull(), col("pos") + col("n_tokens")).alias("name_end"),
    )
    relevant = tokens.filter(col("name_end").isNotNull() | col("token").isNotNull())
    is_covered = coalesce(F.max("name_end").over(position_window), lit(0)) > col("pos")
    uncovered = relevant.withColumn("covered", is_covered).filter(~col("covered"))
    unmatched = uncovered.join(
        word_tags.words("tag != 'PROPN'"), expr("lower(token) = word"), "left_anti"
    )

    runs = unmatched.withColumn(
        "run", col("pos") - dense_rank().over(position_window)
    ).groupBy(*article_cols, "run")
    phrase = array_join(sort_array(collect_set(struct("pos", "token")))["token"], " ")
    per_article = (
        runs.agg(phrase.alias("candidate")).groupBy(*article_cols, "candidate").count()
    )
    candidates = per_article.groupBy("candidate").agg(
        F.sum("count").alias("n_mentions"),
        count("*").alias("n_articles"),
        count_distinct("news_site").alias("n_sites"),
    )
    return candidates.filter(col("n_articles") >= min_articles)


def sample_per_topic(
    classified: DataFrame, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample of articles stratified by topic, with an inverse-probability ``weight``.

    Rows are selected by a hash of seed and id, so the sample does not depend on row order or partitioning.
    """
    articles = checkpoint(classified.select("category", "id"))
    sampled = top_per_group(
        articles, ["category"], f"xxhash64({seed}L, id), id", sample_size, "pick_no"
    )
    with_totals = sampled.join(
        articles.groupBy("category").agg(count("*").alias("n_articles")), "category"
    )
    weight = col("n_articles") / least("n_articles", lit(sample_size))
    return with_totals.select(
        "category", "pick_no", "id", "n_articles", weight.alias("weight")
    )
