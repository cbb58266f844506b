"""Keyword rankings by article, month and topic. Keywords are compared in lower case."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    col,
    count,
    count_if,
    lag,
    lit,
    ln,
    lower,
    posexplode,
    struct,
    when,
)

from newsloom.enrichment.topics import TopicLexicon
from newsloom.enrichment.word_tags import WordTags
from newsloom.functions.times import day_start, utc_month
from newsloom.operators.partitioning import repartition_for_fan_out
from newsloom.operators.ranking import top_per_group
from newsloom.sources.articles import filter_dated_articles
from newsloom.workspace import cached, write_and_read


def top_tfidf_keywords(
    articles: DataFrame, word_tags: WordTags, top_n: int = 5
) -> DataFrame:
    """Return each article's top keywords by TF-IDF ``score``."""
    term_freqs = write_and_read(word_tags.counts(articles.select("id", "summary")))
    doc_freqs = word_tags.table.join_side(
        term_freqs.groupBy("word").agg(count("*").alias("df"))
    )
    score = col("tf") * (1 + ln((articles.count() + 1) / (col("df") + 1)))
    top = top_per_group(
        term_freqs.join(doc_freqs, "word").withColumn("score", score),
        ["id"],
        "score DESC, word",
        top_n,
    )
    return top.select("id", "rank_no", "word", "tf", "df", "score")


def rising(
    articles: DataFrame, word_tags: WordTags, top_n: int = 20, min_articles: int = 3
) -> DataFrame:
    """Return each month's top keywords by month-over-month growth in share of articles."""
    texts = filter_dated_articles(articles).select(
        "id", "summary", utc_month("published_ts").alias("month")
    )
    counts = (
        word_tags.counts(texts)
        .groupBy("month", "word")
        .agg(count("*").alias("n_articles"))
    )
    word_window = Window.partitionBy("word").orderBy("month")
    is_consecutive = lag("month").over(word_window) == add_months("month", -1)
    with_previous = counts.withColumn(
        "n_before",
        when(is_consecutive, lag("n_articles").over(word_window)).otherwise(0),
    )

    # Small enough to broadcast: one row per calendar month, so at most 120,000 rows.
    monthly_totals = (
        texts.select(
            posexplode(array("month", add_months("month", 1))).alias("age", "month")
        )
        .groupBy("month")
        .agg(
            count_if(col("age") == 0).alias("volume"),
            count_if(col("age") == 1).alias("volume_before"),
        )
    )
    growth = (col("n_articles") * (col("volume_before") + 1.0)) / (
        (col("n_before") + 1.0) * col("volume")
    )
    frequent = with_previous.filter(col("n_articles") >= min_articles).join(
        broadcast(monthly_totals), "month"
    )
    top = top_per_group(
        frequent.withColumn("growth", growth), ["month"], "growth DESC, word", top_n
    )
    return top.select(
        day_start("month").alias("month"),
        "rank_no",
        "word",
        "n_articles",
        "n_before",
        "growth",
    )


def _lexicon_words(lexicon: TopicLexicon) -> DataFrame:
    return lexicon.entries.select(lower("term").alias("word"), "category").distinct()


def top_keywords_by_topic(
    articles: DataFrame, word_tags: WordTags, lexicon: TopicLexicon, top_n: int = 20
) -> DataFrame:
    """Return each topic's top keywords by frequency and specificity, using only unambiguously classified articles."""
    unambiguous = (
        lexicon.classify(articles)
        .filter(col("decided_by") == "clear")
        .select("id", "summary", "category")
    )
    counts = (
        word_tags.counts(unambiguous)
        .groupBy("category", "word")
        .agg(count("*").alias("n_in"))
    )
    with_totals = counts.withColumn(
        "n_all", F.sum("n_in").over(Window.partitionBy("word"))
    )
    scored = with_totals.withColumn(
        "score", col("n_in").cast("double") * col("n_in") / col("n_all")
    )
    top = top_per_group(scored, ["category"], "score DESC, word", top_n)
    lexicon_words = _lexicon_words(lexicon).withColumn("in_lexicon", lit(True))
    flagged = top.join(lexicon_words, ["category", "word"], "left").fillna(
        False, "in_lexicon"
    )
    return flagged.select(
        "category", "rank_no", "word", "n_in", "n_all", "score", "in_lexicon"
    )


def expand_lexicon(
    articles: DataFrame,
    word_tags: WordTags,
    lexicon: TopicLexicon,
    n_iterations: int = 3,
    min_support: int = 5,
    min_share: float = 0.8,
) -> DataFrame:
    """Propose new lexicon terms from keywords that occur almost exclusively in one topic's articles.

    Each iteration labels articles using the lexicon expanded so far, so earlier additions bootstrap later
    ones. Article words are partitioned once; an iteration shuffles only counts per word and topic.
    """
    known_words = _lexicon_words(lexicon)
    additions = []
    article_words = word_tags.counts(
        repartition_for_fan_out(articles.select("ingest_seq", "summary"), "ingest_seq")
    ).drop("tf")
    with cached(article_words) as words:
        for iteration in range(1, n_iterations + 1):
            votes = (
                words.join(known_words, "word")
                .groupBy("ingest_seq", "category")
                .count()
            )
            labels = votes.groupBy("ingest_seq").agg(
                F.min(struct(-col("count"), "category"))["category"].alias("category"),
                F.max(struct("count", "category"))["category"].alias("last_of_best"),
            )
            labelled = words.join(
                labels.filter("category = last_of_best").hint("shuffle_hash"),
                "ingest_seq",
            )
            support = labelled.groupBy("word", "category").agg(
                count("*").alias("support")
            )
            shares = support.withColumn(
                "share",
                col("support") / F.sum("support").over(Window.partitionBy("word")),
            )
            candidates = shares.filter(
                (col("support") >= min_support) & (col("share") >= min_share)
            )
            new_words = candidates.join(known_words, "word", "left_anti").withColumn(
                "round_no", lit(iteration)
            )
            additions.append(
                write_and_read(
                    new_words.select("word", "category", "round_no", "support", "share")
                )
            )
            known_words = known_words.union(additions[-1].select("word", "category"))
    return reduce(DataFrame.union, additions)
