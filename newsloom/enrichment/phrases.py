"""Tokenize texts into rows for dictionary joins, and aggregate the matches back to one row per text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, size

from newsloom.functions.text import tokens
from newsloom.operators.joins import LookupTable

Tokenizer = Callable[[str], Column]

IS_FIRST_ROW = "coalesce(pos, 0) = 0"


def explode_tokens(texts_df: DataFrame, tokenizer: Tokenizer = tokens) -> DataFrame:
    """Explode ``summary`` into one row per token, with zero-based ``pos``, ``token`` and the ``tokens`` array.

    A text without tokens keeps one row, with a null position. ``tokens`` allows lookahead within
    the same stage, where it is not copied; drop it before any shuffle.
    """
    tokenized_df = texts_df.withColumn("tokens", tokenizer("summary")).drop("summary")
    return tokenized_df.selectExpr("*", "posexplode_outer(tokens) AS (pos, token)")


def with_token_matches(
    texts_df: DataFrame,
    key_col: str,
    matcher: Callable[[DataFrame], DataFrame],
    *match_cols: str,
) -> DataFrame:
    """Apply ``matcher`` to the ``explode_tokens`` rows and add each of ``match_cols`` as a sorted, distinct array.

    ``key_col`` uniquely identifies a text, and ``matcher`` must keep each text's first row. That row carries
    the original columns, avoiding a join back, and input already partitioned by ``key_col`` is not shuffled.
    """
    non_key_cols_sql = ", ".join(
        f"`{column}`" for column in texts_df.columns if column != key_col
    )
    tokens_df = explode_tokens(
        texts_df.repartition(key_col).selectExpr(
            key_col, "summary", f"struct({non_key_cols_sql}) AS _text"
        )
    )
    matches_df = matcher(
        tokens_df.withColumn("_text", expr(f"if({IS_FIRST_ROW}, _text, NULL)"))
    )
    agg_exprs = [
        expr(f"sort_array(collect_set({name})) AS {name}") for name in match_cols
    ]
    return (
        matches_df.groupBy(key_col)
        .agg(expr("first(_text, true) AS _text"), *agg_exprs)
        .selectExpr(key_col, "_text.*", *match_cols)
    )


class PhraseIndex:
    """Deduplicated dictionary rows, keyed by their tokenized ``term``. Terms can have any number of tokens.

    The first join finds the lengths of the terms that start with each token, so candidate phrases are
    only built where a term can start. The second join looks up those candidates.
    """

    def __init__(self, table: LookupTable, tokenizer: Tokenizer = tokens):
        terms_df = table.rows.withColumn("tokens", tokenizer("term")).withColumn(
            "n_tokens", size("tokens")
        )
        first_tokens_df = terms_df.selectExpr("get(tokens, 0) AS token", "n_tokens")
        phrases_df = terms_df.selectExpr(
            *table.rows.columns, "array_join(tokens, ' ') AS _phrase", "n_tokens"
        )
        self._starts = table.join_side(first_tokens_df.distinct())
        self._phrases = table.join_side(phrases_df.distinct())
        # A shuffle join would copy the full token array for every token, so limit lookahead to the longest term.
        self._reach = (
            None
            if table.is_small
            else first_tokens_df.selectExpr("greatest(max(n_tokens), 1)").first()[0]
        )

    def match(self, tokens_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the ``explode_tokens`` rows to the dictionary terms that start at each token, adding ``n_tokens``.

        With ``how='left'`` every token is kept at least once, with a null ``term`` if it is unmatched.
        """
        start_sql = "pos + 1"
        if self._reach:
            tokens_df = tokens_df.withColumn(
                "tokens", expr(f"slice(tokens, {start_sql}, {self._reach})")
            )
            start_sql = "1"
        phrase = expr(f"array_join(slice(tokens, {start_sql}, n_tokens), ' ')")
        candidates_df = (
            tokens_df.join(self._starts, "token", how)
            .withColumn("_phrase", phrase)
            .drop("tokens")
        )
        return candidates_df.join(self._phrases, ["_phrase", "n_tokens"], how).drop(
            "_phrase"
        )
