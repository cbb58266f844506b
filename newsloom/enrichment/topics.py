"""Topic classification using a manually maintained lexicon."""

from __future__ import annotations

from datetime import date
from functools import cached_property
from itertools import groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, expr, when

from newsloom.enrichment.phrases import IS_FIRST_ROW, PhraseIndex, explode_tokens
from newsloom.functions.expressions import constant_sql, quoted
from newsloom.functions.text import (
    TOKEN,
    WORD,
    WORD_CHARACTER,
    lower_matches_sql,
    lower_tokens,
)
from newsloom.operators.joins import LookupTable
from newsloom.workspace import write_and_read

INLINE_LIMIT = 1_000
MAX_CATEGORIES = 10_000

_IS_EMPTY = "coalesce(summary, '') = ''"
# The two letters whose lowercase form is context-dependent or longer than one character.
_CONTEXT_SENSITIVE_UPPERCASE = (
    "\N{GREEK CAPITAL LETTER SIGMA}",
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}",
)


def _escape_regex(text: str) -> str:
    return "".join(
        char if char.isascii() and char.isalnum() else rf"\x{{{ord(char):x}}}"
        for char in text
    )


def _build_term_pattern(words: list[str], symbols: list[str]) -> str:
    """Build a regex that matches from the first term in a token to the end of that token.

    A plain alternation would try every term at every character. A character-class lookahead on the
    first three letters, followed by branching on the first one, is about three times as fast.
    """
    alternatives = [_escape_regex(symbol) for symbol in symbols]
    if words:
        prefix_length = min(3, *map(len, words))
        prefix_pattern = "".join(
            f"[{_escape_regex(''.join(sorted({word[i] for word in words})))}]"
            for i in range(prefix_length)
        )
        branches = [
            f"{_escape_regex(first_char)}(?:{'|'.join(_escape_regex(word[1:]) for word in group)})"
            for first_char, group in groupby(sorted(words), key=lambda word: word[0])
        ]
        alternatives.append(
            f"(?={prefix_pattern})(?:{'|'.join(branches)}){WORD_CHARACTER}*"
        )
    return "|".join(alternatives) or "(?!)"


class TopicLexicon:
    """A lexicon of topic terms, with rows of (``priority``, ``category``, ``term``).

    A category scores one point per pair of token and lexicon row where the term is a case-insensitive
    substring of the token: 'flaw' matches 'law', and multi-word terms never match. The highest score
    wins; ties are broken by lowest priority value, then by category name.

    A lexicon of up to ``inline_limit`` rows is inlined as a single expression, so classification needs
    no shuffle. A larger one is joined to the substrings of the texts.
    """

    def __init__(self, entries_df: DataFrame, inline_limit: int = INLINE_LIMIT):
        self.entries = entries_df
        is_word_sql = rf"lower(term) RLIKE r'\A{WORD}\z' AS is_word"
        rows = entries_df.selectExpr(
            "priority", "category", "lower(term) AS needle", is_word_sql
        ).take(inline_limit + 1)
        self._inline_rows = rows if len(rows) <= inline_limit else None
        if self._inline_rows is None:
            rows = (
                entries_df.groupBy("category")
                .agg(F.min("priority").alias("priority"))
                .take(MAX_CATEGORIES + 1)
            )
        self.categories = list(
            dict.fromkeys(
                name for _, name in sorted((row.priority, row.category) for row in rows)
            )
        )
        if len(self.categories) > MAX_CATEGORIES:
            raise ValueError(
                f"A topic lexicon can have at most {MAX_CATEGORIES} categories."
            )
        self._names = constant_sql(self.categories, "array<string>")

    def before(self, cutoff_date: date) -> TopicLexicon:
        """Return a lexicon of the terms with ``added_on`` before ``cutoff_date``. All categories keep their priority."""
        term = when(col("added_on") < cutoff_date, col("term")).otherwise("")
        return TopicLexicon(self.entries.withColumn("term", term))

    def scores(self, texts_df: DataFrame) -> DataFrame:
        """Return one row per text and ``category`` with its ``score``, including zero scores."""
        scored_df, scores_sql = self._with_scores(texts_df)
        score_rows_sql = f"inline(zip_with({self._names}, {scores_sql}, (name, n) -> struct(name AS category, n AS score)))"
        return scored_df.selectExpr("*", score_rows_sql).drop("_topics")

    def classify(self, texts_df: DataFrame, unmatched: str | None = None) -> DataFrame:
        """Classify each ``summary``, adding ``category``, ``score`` and ``decided_by``.

        ``decided_by`` is 'clear', 'tie', 'default' (no matches) or 'empty' (null or empty text, whose
        category is ''). The default category is ``unmatched`` if given, and otherwise the first category.
        """
        scored_df, scores_sql = self._with_scores(texts_df)
        classification_sql = f"""struct(
            if({_IS_EMPTY}, '', {self._winner(unmatched)}) AS category,
            coalesce(array_max(scores), 0) AS score,
            CASE
                WHEN {_IS_EMPTY} THEN 'empty'
                WHEN coalesce(array_max(scores), 0) = 0 THEN 'default'
                WHEN size(scores) - size(array_remove(scores, array_max(scores))) > 1 THEN 'tie'
                ELSE 'clear'
            END AS decided_by
        )"""
        return scored_df.selectExpr(
            "*",
            f"inline(transform(array({scores_sql}), scores -> {classification_sql}))",
        ).drop("_topics")

    def classify_by_phrases(
        self, texts_df: DataFrame, unmatched: str = "unclassified"
    ) -> DataFrame:
        """Replace ``summary`` with a ``category`` and ``score`` based on whole-word and phrase matches.

        The other columns of ``texts_df`` must uniquely identify the text.
        """
        key_cols = texts_df.drop("summary").columns
        tokens_df = explode_tokens(
            texts_df.withColumn("_empty", expr(_IS_EMPTY)), lower_tokens
        )
        matches_df = self._phrases.match(tokens_df, "left").filter(
            f"term IS NOT NULL OR {IS_FIRST_ROW}"
        )
        topic_ids_sql = f"array_repeat(array_position({self._names}, category), n_rows)"
        text_topics_df = matches_df.groupBy(*key_cols, "_empty").agg(
            expr(f"flatten(collect_list({topic_ids_sql})) AS _topics")
        )
        scored_df = text_topics_df.withColumn(
            "scores", expr(self._histogram("_topics"))
        )
        category_sql = f"if(_empty, '', {self._winner(unmatched)}) AS category"
        return scored_df.selectExpr(
            *key_cols, category_sql, "coalesce(array_max(scores), 0) AS score"
        )

    def hosts(self, texts_df: DataFrame) -> DataFrame:
        """Explode ``summary`` into one row per lowercase ``token`` occurrence and distinct term it contains.

        The ``needle`` column holds the matched term in lowercase.
        """
        tokens_df = texts_df.withColumn("token", explode(lower_tokens("summary"))).drop(
            "summary"
        )
        if self._inline_rows is not None:
            terms = sorted({row.needle for row in self._scoring_rows})
            matched_terms = expr(
                f"filter({constant_sql(terms, 'array<string>')}, needle -> contains(token, needle))"
            )
            return tokens_df.filter(
                col("token").rlike(_build_term_pattern(terms, []))
            ).withColumn("needle", explode(matched_terms))

        table = LookupTable(
            self.entries.filter(r"term RLIKE r'\A\S+\z'").selectExpr(
                "lower(term) AS needle"
            )
        )
        lengths_sql = constant_sql(
            table.rows.selectExpr("collect_set(length(needle))").first()[0],
            "array<int>",
        )
        substrings_sql = f"transform({lengths_sql}, n -> transform(sequence(1, length(token)), i -> substr(token, i, n)))"
        substrings_df = tokens_df.withColumn(
            "needle", expr(f"explode(array_distinct(flatten({substrings_sql})))")
        )
        return substrings_df.join(
            table.join_side(table.rows.distinct()), "needle", "left_semi"
        )

    @cached_property
    def _phrases(self) -> PhraseIndex:
        term_counts_df = self.entries.groupBy("category", "term").agg(
            expr("int(count(*)) AS n_rows")
        )
        return PhraseIndex(LookupTable(term_counts_df), lower_tokens)

    @cached_property
    def _scoring_rows(self) -> list[Row]:
        return [
            row for row in self._inline_rows if row.needle and " " not in row.needle
        ]

    def _with_scores(self, texts_df: DataFrame) -> tuple[DataFrame, str]:
        """Return the texts, with ``_topics`` added if needed, and SQL for their scores in ``categories`` order."""
        if self._inline_rows is not None:
            return texts_df, self._histogram(self._inline_topics())
        digest_sql = "sha2(summary, 256) AS _digest"
        term_topics_df = self.entries.selectExpr(
            "lower(term) AS needle",
            f"array_position({self._names}, category) AS _topic",
        )
        matches_df = self.hosts(
            texts_df.select("summary").distinct().selectExpr(digest_sql, "summary")
        ).join(term_topics_df, "needle")
        # Materialize so that adaptive query execution can split a join skewed by a heavily duplicated summary.
        text_topics_df = write_and_read(
            matches_df.groupBy("_digest").agg(collect_list("_topic").alias("_topics"))
        )
        joined_df = texts_df.selectExpr("*", digest_sql).join(
            text_topics_df, "_digest", "left"
        )
        return joined_df.drop("_digest"), self._histogram("_topics")

    def _inline_topics(self) -> str:
        """Build SQL for an array with the topic id of every match in ``summary``."""
        rows = self._scoring_rows
        topic_ids = {name: topic_id for topic_id, name in enumerate(self.categories, 1)}
        words = sorted({row.needle for row in rows if row.is_word})
        symbols = sorted(
            {row.needle for row in rows if not row.is_word and len(row.needle) == 1}
        )
        candidates_sql = f"""if(
            {" OR ".join(f"contains(summary, '{letter}')" for letter in _CONTEXT_SENSITIVE_UPPERCASE)},
            {lower_matches_sql("summary", TOKEN)},
            regexp_extract_all(lower(summary), {quoted(_build_term_pattern(words, symbols))}, 0)
        )"""
        terms = [
            {"needle": row.needle, "topic": topic_ids[row.category]} for row in rows
        ]
        terms_sql = constant_sql(terms, "array<struct<needle: string, topic: bigint>>")
        return f"flatten(transform({candidates_sql}, host -> filter({terms_sql}, term -> contains(host, term.needle)).topic))"

    def _histogram(self, topics_sql: str) -> str:
        """Build SQL that counts each topic id in the array ``topics_sql``, which is evaluated only once."""
        topic_ids_sql = constant_sql(
            list(range(1, len(self.categories) + 1)), "array<bigint>"
        )
        count_lambda_sql = f"hits -> transform({topic_ids_sql}, n -> bigint(size(hits) - size(array_remove(hits, n))))"
        return (
            f"transform(array(coalesce({topics_sql}, array())), {count_lambda_sql})[0]"
        )

    def _winner(self, unmatched: str | None) -> str:
        """Build SQL that selects the first category with the highest value in ``scores``."""
        top_category_sql = (
            f"get({self._names}, int(array_position(scores, array_max(scores))) - 1)"
        )
        return (
            top_category_sql
            if unmatched is None
            else f"if(array_max(scores) > 0, {top_category_sql}, {quoted(unmatched)})"
        )
