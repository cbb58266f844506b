"""Named entity extraction using a lookup table of entity names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from newsloom.enrichment.phrases import (
    IS_FIRST_ROW,
    PhraseIndex,
    explode_tokens,
    with_token_matches,
)
from newsloom.operators.joins import BROADCAST_LIMIT_BYTES, LookupTable
from newsloom.schemas import ENTITY_COLUMNS


def _is_outermost(key: str) -> str:
    """Return a SQL predicate that is true for matches not nested in a longer match in the same text.

    Among matches starting at or before its position, an outermost match has the greatest (end, length).
    """
    span_sort_key = "nvl2(term, shiftleft(bigint(pos + n_tokens), 32) + n_tokens, NULL)"
    return (
        f"{span_sort_key} = max({span_sort_key}) OVER (PARTITION BY {key} ORDER BY pos)"
    )


def mark_entities(matches: DataFrame, key: str, also_keep: str = "false") -> DataFrame:
    """Set ``entities`` on the outermost matches.

    Unmatched tokens are dropped unless they are a text's first row or satisfy the ``also_keep`` predicate.
    """
    filtered = matches.filter(f"term IS NOT NULL OR {IS_FIRST_ROW} OR {also_keep}")
    return filtered.withColumn(
        "entities", expr(f"if({_is_outermost(key)}, struct(term, label), NULL)")
    )


class Gazetteer:
    """Lookup table of named entities, as (``term``, ``label``) rows.

    Matching is case-sensitive, uses whole tokens, ignores spacing and excludes matches nested in a
    longer one. It does not detect out-of-vocabulary names or use context; ``newsloom.learning`` has
    a tagger that does both. In all methods, ``key`` is the column that uniquely identifies a text.
    """

    def __init__(
        self, entries: DataFrame, broadcast_limit: int = BROADCAST_LIMIT_BYTES
    ):
        self.index = PhraseIndex(
            LookupTable(entries.select("term", "label").dropna(), broadcast_limit)
        )

    def mentions(self, texts: DataFrame, key: str = "id") -> DataFrame:
        """Replace ``summary`` with one row per entity mention: ``start_pos``, ``n_tokens``, ``term`` and ``label``.

        The other columns are repeated on every mention, so pass only narrow ones.
        """
        matches = self.index.match(explode_tokens(texts.repartition(key))).withColumn(
            "_keep", expr(_is_outermost(key))
        )
        passthrough_columns = texts.drop("summary").columns
        return matches.filter("_keep").selectExpr(
            *passthrough_columns, "pos AS start_pos", "n_tokens", "term", "label"
        )

    def entities(
        self,
        texts: DataFrame,
        key: str = "id",
        labels: tuple[str, ...] = tuple(ENTITY_COLUMNS),
    ) -> DataFrame:
        """Replace ``summary`` with one row per distinct (``term``, ``label``) and its count, ``n_mentions``."""
        mentions = self.mentions(texts, key).filter(col("label").isin(*labels))
        return mentions.groupBy(*texts.drop("summary").columns, "term", "label").agg(
            expr("count(*) AS n_mentions")
        )

    def with_entities(self, texts: DataFrame, key: str = "id") -> DataFrame:
        """Add ``entities``, a sorted array of the distinct (``term``, ``label``) pairs in each ``summary``."""
        return with_token_matches(
            texts,
            key,
            lambda df: mark_entities(self.index.match(df, "left"), key),
            "entities",
        )
