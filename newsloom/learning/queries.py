"""Predefined ML jobs. Each takes a Spark session and a ``Dataset`` folder.

Articles and labelled samples are returned together, keyed by ``origin`` and ``item_id``.
Holdout samples are never used for training. Jobs that accept an ``output`` folder (a new workspace
by default) write their ``model`` and evaluation ``report`` there.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from newsloom.analytics.audits import span_accuracy
from newsloom.dataset import Dataset
from newsloom.learning import embeddings, forecast
from newsloom.learning.classifier import TopicClassifier
from newsloom.learning.discovery import TopicMixture
from newsloom.learning.taggers import EntityTagger, KeywordTagger
from newsloom.operators.partitioning import repartition_for_fan_out
from newsloom.schemas import ENTITY_COLUMNS
from newsloom.workspace import cached, checkpoint, new_workspace, save, write_and_read

_ARTICLE, _SAMPLE = "article", "sample"


def _union_articles_and_samples(articles: DataFrame, samples: DataFrame) -> DataFrame:
    def select_with_origin(df: DataFrame, origin: str, id_col: str) -> DataFrame:
        return df.select(
            lit(origin).alias("origin"), col(id_col).alias("item_id"), "summary"
        )

    return select_with_origin(articles, _ARTICLE, "id").union(
        select_with_origin(samples, _SAMPLE, "sample_id")
    )


def _split_train_holdout(dataset: Dataset) -> tuple[DataFrame, DataFrame]:
    return dataset.samples.filter(~col("holdout")), dataset.samples.filter("holdout")


def learn_topic_classifier(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train and save a topic classifier on editorial labels, then classify all articles and holdout samples."""
    dataset = Dataset(spark, folder)
    output = output or new_workspace(spark, "topic_classifier")
    train_df, holdout_df = _split_train_holdout(dataset)
    TopicClassifier.train(train_df).save(spark, output)
    classifier = TopicClassifier.load(spark, output)
    save(classifier.accuracy(holdout_df), f"{output}/report")
    return classifier.classify(
        _union_articles_and_samples(dataset.articles, holdout_df)
    ).drop("summary")


def learn_unmatched_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Predict topics for texts with tied or no lexicon matches, training on unambiguously matched articles."""
    dataset = Dataset(spark, folder)
    rule_df = write_and_read(
        dataset.lexicon.classify(
            _union_articles_and_samples(dataset.articles, dataset.samples)
        )
    )
    classifier = TopicClassifier.train(
        rule_df.filter((col("origin") == _ARTICLE) & (col("decided_by") == "clear"))
    )
    unresolved_df = rule_df.filter(
        col("decided_by").isin("tie", "default")
    ).withColumnRenamed("category", "rule_category")
    return classifier.classify(unresolved_df).select(
        "origin", "item_id", "decided_by", "rule_category", "category"
    )


def learn_entity_tagger(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    n_shards: int | None = None,
) -> DataFrame:
    """Train a named entity tagger for companies, people and places, then tag all articles and holdout samples."""
    dataset = Dataset(spark, folder)
    output = output or new_workspace(spark, "entity_tagger")
    train_df, holdout_df = _split_train_holdout(dataset)
    tagger = EntityTagger.train(train_df, f"{output}/model", n_shards)
    eval_df = holdout_df.filter(col("spans").isNotNull())
    accuracy = span_accuracy(
        eval_df, tagger.names(eval_df.select("sample_id", "summary"))
    )
    save(accuracy.filter(col("label").isin(*ENTITY_COLUMNS)), f"{output}/report")
    return tagger.names(_union_articles_and_samples(dataset.articles, holdout_df))


def learn_keyword_tagger(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    n_shards: int | None = None,
) -> DataFrame:
    """Train a part-of-speech tagger for nouns and adjectives, then tag all articles and holdout samples."""
    dataset = Dataset(spark, folder)
    train_df, holdout_df = _split_train_holdout(dataset)
    tagger = KeywordTagger.train(
        train_df, f"{output or new_workspace(spark, 'keyword_tagger')}/model", n_shards
    )
    return tagger.keywords(_union_articles_and_samples(dataset.articles, holdout_df))


def discover_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an 11-topic mixture model on article keywords and assign a topic to each article and sample."""
    dataset = Dataset(spark, folder)
    texts = _union_articles_and_samples(
        dataset.articles, dataset.table("annotated_summaries")
    )
    keyed_df = texts.withColumn("item", concat_ws(" ", "origin", "item_id"))
    with cached(
        dataset.word_tags.counts(
            repartition_for_fan_out(keyed_df.select("item", "summary"), "item")
        ).drop("tf")
    ) as words:
        model = TopicMixture.fit(words.filter(col("item").startswith(_ARTICLE)), "item")
        assignments = checkpoint(model.assign(words, "item"))
    n_words = coalesce("n_words", lit(0)).cast("int").alias("n_words")
    return keyed_df.join(assignments, "item", "left").select(
        "origin", "item_id", n_words, "topic_no", "topic_words"
    )


def forecast_topic_volume(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    first_month: date = date(2021, 1, 1),
    n_known: int = 54,
) -> DataFrame:
    """Forecast monthly article volume per topic six months ahead, alongside actual and prior-year volumes."""
    dataset = Dataset(spark, folder)
    forecasts = checkpoint(
        forecast.forecast_monthly_volume(
            dataset.lexicon.classify(dataset.articles), first_month, n_known
        )
    )
    save(
        forecast.relative_errors(forecasts),
        f"{output or new_workspace(spark, 'forecast')}/report",
    )
    return forecasts


def suggest_lexicon_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Train word embeddings on the summaries and suggest ten similar words for each lexicon term."""
    dataset = Dataset(spark, folder)
    return embeddings.similar_words(
        dataset.table("topic_lexicon"), embeddings.word_vectors(dataset.articles)
    )
