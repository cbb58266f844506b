"""Access to the input tables used by the predefined queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from newsloom.enrichment.curate import Dictionaries, classified_bylines
from newsloom.enrichment.gazetteer import Gazetteer
from newsloom.enrichment.topics import TopicLexicon
from newsloom.enrichment.word_tags import WordTags
from newsloom.operators.partitioning import ensure_min_partitions
from newsloom.schemas import FEED_TYPES, TABLE_SCHEMAS
from newsloom.sources.articles import deduplicate_articles
from newsloom.workspace import run_concurrently


class Dataset:
    """Reader for the tables in ``newsloom.schemas.TABLE_SCHEMAS``, each stored as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @cached_property
    def items(self) -> DataFrame:
        """All article feed records, including duplicates, with a ``type`` column added."""
        return self.table("feed_articles").withColumn(
            "type", lit(FEED_TYPES["articles"])
        )

    @cached_property
    def articles(self) -> DataFrame:
        """Articles deduplicated by ``id``, keeping the first ingested record."""
        return deduplicate_articles(self.items)

    @cached_property
    def summaries(self) -> DataFrame:
        """The ``id`` and ``summary`` of each article."""
        return self.articles.select("id", "summary")

    @cached_property
    def classified_bylines(self) -> DataFrame:
        """One row per article and ``authors`` entry, with the article's topic."""
        return classified_bylines(self.articles, self.lexicon)

    @cached_property
    def responses(self) -> DataFrame:
        """The recorded HTTP responses from the feeds."""
        return ensure_min_partitions(self.table("feed_pages"))

    @cached_property
    def lines(self) -> DataFrame:
        """The raw lines from a landing folder."""
        return ensure_min_partitions(self.table("landing_lines"))

    @cached_property
    def samples(self) -> DataFrame:
        """The summaries labelled by editors."""
        return ensure_min_partitions(self.table("annotated_summaries"))

    @cached_property
    def lexicon(self) -> TopicLexicon:
        """The lexicon used for topic classification."""
        return TopicLexicon(self.table("topic_lexicon"))

    @cached_property
    def gazetteer(self) -> Gazetteer:
        """The gazetteer used for named entity extraction."""
        return Gazetteer(self.table("gazetteer"))

    @cached_property
    def word_tags(self) -> WordTags:
        """The part-of-speech tags used for keyword extraction."""
        return WordTags(self.table("word_tags"))

    @cached_property
    def dictionaries(self) -> Dictionaries:
        """The lexicon, gazetteer and word tags, loaded concurrently."""
        loaded = run_concurrently(
            self.spark,
            lambda: self.lexicon,
            lambda: self.gazetteer,
            lambda: self.word_tags,
        )
        return Dictionaries(*loaded)
