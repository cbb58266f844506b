"""Context-aware entity and keyword taggers trained on labelled summaries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, substr

from newsloom.enrichment.word_tags import KEYWORD_TAGS
from newsloom.functions.expressions import constant_sql, pushdown_barrier
from newsloom.functions.text import tokens
from newsloom.learning.token_model import TokenModel
from newsloom.schemas import ENTITY_COLUMNS

_BACKGROUND_TAG = "OTHER"
_BEGINS, _CONTINUES = "B_", "I_"
_ENTITY_TAGS = [
    prefix + label for label in ENTITY_COLUMNS for prefix in (_BEGINS, _CONTINUES)
]


def _class_index_sql(tag_sql: str, tags: Sequence[str]) -> str:
    """Build SQL for the 1-based index of ``tag_sql`` in ``tags``, or 0 if it is not found."""
    return (
        f"coalesce(array_position({constant_sql(tags, 'array<string>')}, {tag_sql}), 0)"
    )


@dataclass(frozen=True)
class KeywordTagger:
    """Tags nouns and adjectives, using context to disambiguate words such as 'test' (noun or verb)."""

    model: TokenModel

    @classmethod
    def train(
        cls, samples: DataFrame, model_path: str, n_shards: int | None = None
    ) -> KeywordTagger:
        """Train on samples whose ``tags`` has exactly one entry per token and save the model to ``model_path``."""
        tokenized_df = samples.withColumn("tokens", pushdown_barrier(tokens("summary")))
        labelled_df = tokenized_df.filter(
            "array_size(tags) = array_size(tokens) AND forall(tags, tag -> tag IS NOT NULL)"
        )
        labels_sql = (
            f"transform(tags, tag -> {_class_index_sql('tag', KEYWORD_TAGS)}) AS labels"
        )
        examples = labelled_df.selectExpr("sample_id", "tokens", labels_sql)
        return cls(
            TokenModel.train(
                examples, [_BACKGROUND_TAG, *KEYWORD_TAGS], model_path, n_shards
            )
        )

    def keywords(self, texts: DataFrame) -> DataFrame:
        """Explode ``summary`` into one row per noun or adjective, with ``pos``, ``token`` and ``tag``."""
        return self.model.tag(texts).drop("confidence")


@dataclass(frozen=True)
class EntityTagger:
    """Recognises companies, people and places, including out-of-vocabulary names."""

    model: TokenModel

    @classmethod
    def train(
        cls, samples: DataFrame, model_path: str, n_shards: int | None = None
    ) -> EntityTagger:
        """Train on samples with non-null ``spans`` and save the model to ``model_path``."""
        covering_spans_sql = "filter(spans, span -> pos - span.start_pos BETWEEN 0 AND span.n_tokens - 1)"
        prefix_sql = f"if(span.start_pos = pos, '{_BEGINS}', '{_CONTINUES}')"
        tag_sql = f"get(transform({covering_spans_sql}, span -> {prefix_sql} || span.label), 0)"
        labels_sql = f"transform(tokens, (token, pos) -> {_class_index_sql(tag_sql, _ENTITY_TAGS)}) AS labels"
        labelled_df = samples.filter("spans IS NOT NULL").withColumn(
            "tokens", pushdown_barrier(tokens("summary"))
        )
        examples = labelled_df.selectExpr("sample_id", "tokens", labels_sql)
        return cls(
            TokenModel.train(
                examples, [_BACKGROUND_TAG, *_ENTITY_TAGS], model_path, n_shards
            )
        )

    def names(self, texts: DataFrame) -> DataFrame:
        """Explode ``summary`` into one row per entity, with ``start_pos``, ``n_tokens``, ``name`` and ``label``.

        Each entity takes the label of its highest-confidence token. Spans are built in the tagging task,
        so no shuffle is needed.
        """
        spans = self.model.spans(
            texts, [tag for tag in self.model.classes if tag.startswith(_CONTINUES)]
        )
        label = substr("tag", lit(len(_BEGINS) + 1))
        return (
            spans.withColumnRenamed("span", "name")
            .withColumn("label", label)
            .drop("tag")
        )
