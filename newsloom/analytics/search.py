"""A persistent inverted index of article summaries with BM25 search."""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    broadcast,
    col,
    count,
    explode,
    lit,
    ln,
    octet_length,
    size,
    when,
)

from newsloom.functions.text import lower_words
from newsloom.operators.ranking import top_per_group
from newsloom.workspace import save

BM25_K1 = 1.2
BM25_B = 0.75

_POSTINGS_SCHEMA = "word string, ingest_seq bigint, id bigint, length int, tf bigint"
# Sentinel term added to every indexed article. Its postings give the collection size.
_ALL_ARTICLES_TERM = ""
_PUSHDOWN_LIMIT = 1_000


@dataclass(frozen=True)
class InvertedIndex:
    """Inverted index with one posting per article and distinct word.

    Partitioning by article avoids shuffling postings and keeps frequent words from skewing file sizes.
    Each file is sorted by word so searches can skip irrelevant Parquet pages. A task counts and sorts
    the words of at most roughly ``bytes_per_task`` of text, regardless of collection size.
    """

    spark: SparkSession
    folder: str
    bytes_per_task: int = 8 * 2**20

    def build(self, articles: DataFrame) -> None:
        """Build the index from ``articles``, overwriting any existing index."""
        n_bytes = articles.agg(F.sum(octet_length("summary"))).first()[0] or 0
        n_partitions = max(
            ceil(n_bytes / self.bytes_per_task),
            self.spark.sparkContext.defaultParallelism,
        )
        partitioned = articles.select("id", "ingest_seq", "summary").repartition(
            n_partitions, "ingest_seq"
        )
        tokenised = partitioned.select(
            "id", "ingest_seq", lower_words("summary").alias("words")
        )
        index_terms = when(size("words") > 0, array_append("words", _ALL_ARTICLES_TERM))
        words = tokenised.select(
            "id",
            "ingest_seq",
            size("words").alias("length"),
            explode(index_terms).alias("word"),
        )
        postings = words.groupBy("word", "ingest_seq", "id", "length").agg(
            count("*").alias("tf")
        )
        save(postings.sortWithinPartitions("word"), self.folder)

    def search(self, queries: DataFrame, top_n: int = 20) -> DataFrame:
        """Return the top articles by BM25 for each ``search``, querying the distinct words in its rows' ``text``."""
        postings = self.spark.read.schema(_POSTINGS_SCHEMA).parquet(self.folder)
        articles = postings.filter(col("word") == _ALL_ARTICLES_TERM)
        n_articles, mean_length = articles.agg(count("*"), avg("length")).first()

        query_terms = queries.select(
            "search", explode(lower_words("text")).alias("word")
        )
        words = [row.word for row in query_terms.take(_PUSHDOWN_LIMIT + 1)]
        if len(words) <= _PUSHDOWN_LIMIT:
            hits = postings.filter(col("word").isin(sorted(set(words))))
            apply_join_hint = broadcast
        else:
            hits = postings.join(query_terms, "word", "left_semi")
            apply_join_hint = lambda df: df

        idf = ln(1 + (n_articles - count("*") + 0.5) / (count("*") + 0.5))
        weights = query_terms.distinct().join(
            hits.groupBy("word").agg(idf.alias("rarity")), "word"
        )
        length_norm = BM25_K1 * (
            1 - BM25_B + BM25_B * col("length") / lit(mean_length).cast("double")
        )
        score = F.sum(
            col("rarity") * (BM25_K1 + 1) * col("tf") / (col("tf") + length_norm)
        )
        scored = (
            hits.join(apply_join_hint(weights), "word")
            .groupBy("search", "ingest_seq", "id")
            .agg(score.alias("score"))
        )
        # Round scores so that floating-point differences caused by summation order do not break ties.
        top = top_per_group(
            scored, ["search"], "round(score, 9) DESC, ingest_seq", top_n
        )
        return top.select("search", "rank_no", "id", "score")
