"""Keyword extraction using a part-of-speech lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lower

from newsloom.enrichment.phrases import IS_FIRST_ROW, with_token_matches
from newsloom.functions.expressions import quoted
from newsloom.functions.text import tokens
from newsloom.operators.joins import BROADCAST_LIMIT_BYTES, LookupTable

KEYWORD_TAGS = ("NOUN", "ADJ")


class WordTags:
    """A part-of-speech dictionary, with rows of (``word``, ``tag``).

    A keyword is a token that, ignoring case, can be a noun or an adjective. There is no stemming or
    stop word removal, and context is ignored; see ``newsloom.learning`` for a context-aware tagger.
    """

    def __init__(
        self,
        entries_df: DataFrame,
        keyword_tags: tuple[str, ...] = KEYWORD_TAGS,
        broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    ):
        self.table = LookupTable(entries_df.select("word", "tag"), broadcast_limit)
        self._keywords = self.words(f"tag IN ({', '.join(map(quoted, keyword_tags))})")

    def words(self, condition: str) -> DataFrame:
        """Return the distinct lowercase words whose ``tag`` satisfies the SQL ``condition``, prepared for a join."""
        return self.table.join_side(
            self.table.rows.filter(condition)
            .selectExpr("lower(word) AS word")
            .distinct()
        )

    def with_keywords(self, texts_df: DataFrame, key_col: str = "id") -> DataFrame:
        """Add ``keywords``: a sorted array of the distinct keywords in each ``summary``, in their original case."""

        def match_keywords(tokens_df: DataFrame) -> DataFrame:
            return self.mark_keywords(tokens_df.drop("tokens")).filter(
                f"keywords IS NOT NULL OR {IS_FIRST_ROW}"
            )

        return with_token_matches(texts_df, key_col, match_keywords, "keywords")

    def mark_keywords(self, tokens_df: DataFrame) -> DataFrame:
        """Add ``keywords`` to token rows: the token if it is a keyword, otherwise null."""
        joined_df = tokens_df.join(self._keywords, expr("lower(token) = word"), "left")
        return joined_df.withColumn("keywords", expr("nvl2(word, token, NULL)"))

    def occurrences(self, texts_df: DataFrame) -> DataFrame:
        """Explode ``summary`` into one row per keyword occurrence, lowercased in ``word``."""
        tokens_df = texts_df.withColumn("word", explode(tokens("summary"))).drop(
            "summary"
        )
        return tokens_df.withColumn("word", lower("word")).join(
            self._keywords, "word", "left_semi"
        )

    def counts(self, texts_df: DataFrame) -> DataFrame:
        """Return one row per text and distinct keyword ``word``, with its term frequency ``tf``.

        The columns of ``texts_df`` other than ``summary`` must uniquely identify the text.
        """
        occurrences_df = self.occurrences(texts_df)
        return occurrences_df.groupBy(occurrences_df.columns).agg(
            expr("count(*) AS tf")
        )
