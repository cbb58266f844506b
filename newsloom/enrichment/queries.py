"""Predefined enrichment queries. Each takes a Spark session and a ``Dataset`` folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, size

from newsloom.dataset import Dataset
from newsloom.enrichment.curate import curate, entity_lists, keyword_list, preview
from newsloom.enrichment.models import (
    TextModel,
    apply_model,
    make_dictionary_model_loader,
)
from newsloom.functions.text import tokens
from newsloom.schemas import ANNOTATION_COLUMNS


def summary_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per token of each article's summary, with its position."""
    return Dataset(spark, folder).articles.select(
        "id", posexplode(tokens("summary")).alias("pos", "token")
    )


def entity_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Return every mention of a gazetteer entity, with its position in the summary."""
    dataset = Dataset(spark, folder)
    return dataset.gazetteer.mentions(dataset.summaries)


def article_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Return each article's distinct companies, people and places."""
    dataset = Dataset(spark, folder)
    entity_cols = entity_lists()
    return (
        dataset.gazetteer.with_entities(dataset.summaries)
        .withColumns(entity_cols)
        .select("id", *entity_cols)
    )


def article_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return each article's distinct nouns and adjectives."""
    dataset = Dataset(spark, folder)
    keywords_df = dataset.word_tags.with_keywords(dataset.summaries)
    return keywords_df.select(
        "id", keyword_list().alias("key_words"), size("keywords").alias("n_keywords")
    )


def topic_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every article for every topic by matching lexicon terms as substrings of its tokens."""
    dataset = Dataset(spark, folder)
    return dataset.lexicon.scores(dataset.summaries).drop("summary")


def topic_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Return each article's top-scoring topic, and whether it was a clear winner, a tie or the default."""
    dataset = Dataset(spark, folder)
    return dataset.lexicon.classify(dataset.summaries).drop("summary")


def topic_classify_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Classify articles by whole words and phrases, and flag those where substring matching disagrees."""
    dataset = Dataset(spark, folder)
    substring_topics_df = dataset.lexicon.classify(dataset.summaries).select(
        "id", "summary", col("category").alias("usual")
    )
    differs = ~col("category").eqNullSafe(col("usual"))
    return dataset.lexicon.classify_by_phrases(substring_topics_df).select(
        "id", "category", "score", differs.alias("differs")
    )


def batch_annotate(
    spark: SparkSession, folder: str, load_model: Callable[[], TextModel] | None = None
) -> DataFrame:
    """Compute each article's five annotation columns with a Python model, dictionary-based by default."""
    dataset = Dataset(spark, folder)
    load_model = load_model or make_dictionary_model_loader(
        *map(dataset.table, ["topic_lexicon", "gazetteer", "word_tags"])
    )
    return apply_model(dataset.summaries, load_model).select("id", *ANNOTATION_COLUMNS)


def curated_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Build the curated table: the first record received per id, one row per author, with entities, keywords and topic."""
    dataset = Dataset(spark, folder)
    return curate(dataset.articles, dataset.dictionaries).drop("author_pos")


def curated_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ten curated rows as a quick, deterministic check of the enrichment."""
    dataset = Dataset(spark, folder)
    return preview(dataset.articles, dataset.dictionaries)
