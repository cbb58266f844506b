"""Unsupervised topic discovery from article keywords, without a lexicon or labels.

A summary is too short to cover several topics, so the model is a mixture of word
distributions with one topic per text, fitted by expectation maximisation (EM). The model is stored as a
table with one row per word, and each step is a join and two aggregations.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain, repeat

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, expr

from newsloom.functions.expressions import constant
from newsloom.functions.text import LIST_SEPARATOR
from newsloom.operators.ranking import top_per_group
from newsloom.workspace import write_and_read

_SMOOTHING = 0.01
# The initial topics are nearly identical, so the first iterations amplify their differences to break symmetry.
_INITIAL_SHARPNESS = (50, 50)


@dataclass(frozen=True)
class TopicMixture:
    """A topic mixture model. ``counts`` holds each ``word``'s per-topic ``weights``; ``totals`` sums them by topic."""

    counts: DataFrame
    totals: list[float]

    @classmethod
    def fit(
        cls,
        words_df: DataFrame,
        key_col: str,
        n_topics: int = 11,
        tolerance: float = 0.03,
        seed: int = 0,
    ) -> TopicMixture:
        """Fit on one row per text (``key_col``) and distinct ``word``. All texts are weighted equally.

        Converges when the fraction of total weight reassigned in an iteration is at most ``tolerance``.
        ``words_df`` should be cached and partitioned by ``key_col``, so that only per-word sums are shuffled.
        """
        initial_odds_sql = _array_sql(
            f"double(pmod(xxhash64({key_col}, {seed}), {n_topics}) = {topic})"
            for topic in range(n_topics)
        )
        texts_df = (
            words_df.groupBy(key_col)
            .agg(expr("count(*) AS n_words"))
            .withColumn("odds", expr(initial_odds_sql))
        )
        model = cls._maximise(words_df, key_col, texts_df, n_topics)
        for sharpness in chain(_INITIAL_SHARPNESS, repeat(1)):
            odds_sql = _array_sql(
                f"exp({sharpness} * (fits[{topic}] - best))"
                for topic in range(n_topics)
            )
            texts_df = (
                model._fits(words_df, key_col)
                .withColumn("best", array_max("fits"))
                .withColumn("odds", expr(odds_sql))
            )
            previous_model = model
            model = cls._maximise(words_df, key_col, texts_df, n_topics)
            if sharpness == 1 and model.share_moved_since(previous_model) <= tolerance:
                return model

    def share_moved_since(self, other: TopicMixture) -> float:
        """Return the fraction of total weight that changed topic since ``other``, a model with the same vocabulary."""
        joined_df = self.counts.join(
            other.counts.withColumnRenamed("weights", "others"), "word"
        )
        l1_distance_sql = " + ".join(
            f"abs(weights[{topic}] - others[{topic}])"
            for topic in range(len(self.totals))
        )
        return (
            joined_df.selectExpr(f"coalesce(sum({l1_distance_sql}), 0)").first()[0]
            / 2
            / sum(self.totals)
        )

    @classmethod
    def _maximise(
        cls, words_df: DataFrame, key_col: str, texts_df: DataFrame, n_topics: int
    ) -> TopicMixture:
        """Run the M-step: distribute each text's words across the topics in proportion to its ``odds``."""
        topics = range(n_topics)
        weight_sql = (
            f"1 / n_words / ({' + '.join(f'odds[{topic}]' for topic in topics)})"
        )
        weighted_df = words_df.join(
            texts_df.selectExpr(key_col, "odds", f"{weight_sql} AS weight").hint(
                "shuffle_hash"
            ),
            key_col,
        )
        sums_sql = _array_sql(
            f"sum(odds[{topic}] * weight) + {_SMOOTHING}" for topic in topics
        )
        counts_df = write_and_read(
            weighted_df.groupBy("word").agg(expr(f"{sums_sql} AS weights"))
        )
        (totals,) = counts_df.selectExpr(
            _array_sql(f"coalesce(sum(weights[{topic}]), 1)" for topic in topics)
        ).first()
        return cls(counts_df, totals)

    def _fits(self, words_df: DataFrame, key_col: str) -> DataFrame:
        """Return each text's ``n_words`` and per-topic log-likelihoods ``fits``. Out-of-vocabulary words score zero."""
        log_probs_sql = _array_sql(
            f"ln(weights[{topic}] / {total}D)"
            for topic, total in enumerate(self.totals)
        )
        log_likelihoods_sql = _array_sql(
            f"coalesce(sum(logs[{topic}]), 0)" for topic in range(len(self.totals))
        )
        scored_df = words_df.join(
            self.counts.selectExpr("word", f"{log_probs_sql} AS logs"), "word", "left"
        )
        return scored_df.groupBy(key_col).agg(
            expr("count(*) AS n_words"), expr(f"{log_likelihoods_sql} AS fits")
        )

    def describe(self, size: int = 10) -> list[str]:
        """Return each topic's top words, ranked by both frequency in the topic and exclusivity to it."""
        total_weight_sql = (
            "aggregate(weights, 0D, (total, each) -> total + each) AS overall"
        )
        weights_df = self.counts.selectExpr(
            "word", total_weight_sql, "posexplode(weights) AS (topic_no, weight)"
        )
        top_words_df = top_per_group(
            weights_df,
            ["topic_no"],
            "weight * pow(weight / overall, 2) DESC, word",
            size,
        )
        ranked_rows = sorted(
            top_words_df.select("topic_no", "rank_no", "word").collect()
        )
        topics = range(len(self.totals))
        return [
            LIST_SEPARATOR.join(
                row.word for row in ranked_rows if row.topic_no == topic
            )
            for topic in topics
        ]

    def assign(self, words_df: DataFrame, key_col: str) -> DataFrame:
        """Return each text's ``n_words``, most likely ``topic_no`` and that topic's description ``topic_words``."""
        top_topic_sql = "int(array_position(fits, array_max(fits))) - 1 AS topic_no"
        assigned_df = self._fits(words_df, key_col).selectExpr(
            key_col, "n_words", top_topic_sql
        )
        return assigned_df.withColumn(
            "topic_words", constant(self.describe(), "array<string>")[col("topic_no")]
        )


def _array_sql(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"
