"""From feed records to curated rows: one per author, with entities, keywords and topic."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array_join, expr, row_number

from newsloom.enrichment.gazetteer import Gazetteer, mark_entities
from newsloom.enrichment.phrases import with_token_matches
from newsloom.enrichment.topics import TopicLexicon
from newsloom.enrichment.word_tags import WordTags
from newsloom.functions.text import LIST_SEPARATOR, fill_blank
from newsloom.schemas import CURATED_COLUMNS, ENTITY_COLUMNS, LIST_COLUMNS
from newsloom.sources.articles import bylines, filter_authored_articles


def entity_lists() -> dict[str, Column]:
    """The company, people and place lists of ``entities``, by column name."""
    return {
        column: expr(
            f"array_join(filter(entities, entity -> entity.label = '{label}').term, '{LIST_SEPARATOR}')"
        )
        for label, column in ENTITY_COLUMNS.items()
    }


def keyword_list() -> Column:
    """``keywords`` as one text."""
    return array_join("keywords", LIST_SEPARATOR)


class Enricher(Protocol):
    """Whatever gives records their five annotation columns."""

    def annotate(self, records: DataFrame, key: str) -> DataFrame:
        """Add the entity lists, ``key_words`` and ``category`` to records that ``key`` identifies."""


@dataclass(frozen=True)
class Dictionaries:
    """Enrichment by three tables, entirely with built-in operators."""

    lexicon: TopicLexicon
    gazetteer: Gazetteer
    word_tags: WordTags

    def with_matches(self, records: DataFrame, key: str = "id") -> DataFrame:
        """Add the arrays ``entities`` and ``keywords``, from one pass over each summary's tokens."""

        def find(tokens: DataFrame) -> DataFrame:
            looked_up = self.word_tags.mark_keywords(
                self.gazetteer.index.match(tokens, "left")
            )
            return mark_entities(looked_up, key, also_keep="keywords IS NOT NULL")

        return with_token_matches(records, key, find, "entities", "keywords")

    def annotate(self, records: DataFrame, key: str = "id") -> DataFrame:
        """Add the entity lists, ``key_words`` and ``category`` to records that ``key`` identifies."""
        matched = self.with_matches(records, key)
        listed = matched.withColumns(
            {**entity_lists(), "key_words": keyword_list()}
        ).drop("entities", "keywords")
        return self.lexicon.classify(listed).drop("score", "decided_by")


def curate(
    records: DataFrame, enricher: Enricher, key: str = "id", keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per record and authors entry: the curated columns, ``author_pos`` and the columns to ``keep``.

    A summary is analysed once, before the byline multiplies it, and not at all without authors.
    """
    needed = [
        column
        for column in records.columns
        if column in {*CURATED_COLUMNS, "authors", key, *keep}
    ]
    annotated = enricher.annotate(
        filter_authored_articles(records).selectExpr(*needed), key
    )
    rows = bylines(
        annotated.withColumns({column: fill_blank(column) for column in LIST_COLUMNS})
    )
    return rows.selectExpr(*CURATED_COLUMNS, "author_pos", *keep)


def classified_bylines(records: DataFrame, lexicon: TopicLexicon) -> DataFrame:
    """The curated rows without entities and keywords, for jobs that only count them."""
    return bylines(lexicon.classify(filter_authored_articles(records)))


def preview(articles: DataFrame, enricher: Enricher, size: int = 10) -> DataFrame:
    """The first ``size`` curated rows by id and author. Only the articles that can supply them are enriched."""
    first_articles = filter_authored_articles(articles).orderBy("id").limit(size)
    order = ["id", "author_name"]
    rows = curate(first_articles, enricher).orderBy(*order).limit(size)
    return rows.select(
        row_number().over(Window.orderBy(*order)).alias("row_no"), *CURATED_COLUMNS
    )
