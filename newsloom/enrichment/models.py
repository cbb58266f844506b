"""Batch inference with Python text models over article summaries."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pandas_udf

from newsloom.enrichment.topics import TopicLexicon
from newsloom.enrichment.word_tags import KEYWORD_TAGS
from newsloom.functions.text import LIST_SEPARATOR
from newsloom.operators.joins import BROADCAST_LIMIT_BYTES, LookupTable
from newsloom.schemas import ANNOTATION_COLUMNS, ENTITY_COLUMNS, LIST_COLUMNS

TextModel = Callable[[str], Sequence[str]]

SPACY_PIPELINE = "en_core_web_sm"

_TOKEN_PATTERN = re.compile(r"[^\W_]+|[^\t-\r ]")


def apply_model(
    texts: DataFrame,
    load_model: Callable[[], TextModel],
    columns: Sequence[str] = tuple(ANNOTATION_COLUMNS),
) -> DataFrame:
    """Apply a model to each ``summary`` and add its string outputs as ``columns``.

    ``load_model`` runs once per task. Models with a ``pipe`` method receive whole batches. Summaries are
    deduplicated within each batch; null and empty ones skip inference and get '' in every output column.
    """
    empty_row = ("",) * len(columns)

    def annotate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = load_model()
        for summaries in batches:
            unique_texts = [text for text in summaries.unique() if text]
            predictions = (
                model.pipe(unique_texts)
                if hasattr(model, "pipe")
                else map(model, unique_texts)
            )
            annotations = dict(zip(unique_texts, map(tuple, predictions), strict=True))
            yield pd.DataFrame(
                [annotations.get(text, empty_row) for text in summaries],
                columns=list(columns),
            )

    annotate_udf = pandas_udf(
        annotate, ", ".join(f"{column} string" for column in columns)
    )
    return texts.withColumn("_annotation", annotate_udf("summary")).select(
        *texts.columns, "_annotation.*"
    )


@dataclass(frozen=True)
class ModelEnricher:
    """Enricher backed by a Python model. If ``lexicon`` is set, the model must return only the four list columns."""

    load_model: Callable[[], TextModel]
    lexicon: TopicLexicon | None = None

    def annotate(self, records: DataFrame, key: str = "id") -> DataFrame:
        """Add the entity lists, ``key_words`` and ``category``. Rows are not shuffled, so ``key`` is unused."""
        if self.lexicon is None:
            return apply_model(records, self.load_model)
        return self.lexicon.classify(
            apply_model(records, self.load_model, LIST_COLUMNS)
        ).drop("score", "decided_by")


def _format_annotation_lists(
    entities: Sequence[tuple[str, str]], keywords: Iterable[str]
) -> list[str]:
    terms_by_label = [
        [term for term, label in entities if label == target_label]
        for target_label in ENTITY_COLUMNS
    ]
    return [
        LIST_SEPARATOR.join(sorted(set(values)))
        for values in [*terms_by_label, keywords]
    ]


class SpacyModel:
    """Extract entity and keyword lists with a pretrained spaCy pipeline, which must be installed on the executors."""

    def __init__(self, name: str = SPACY_PIPELINE):
        try:
            import spacy
        except ImportError as error:
            raise RuntimeError(
                f"Install spacy and its pipeline {name} on every executor."
            ) from error
        self._pipeline = spacy.load(name, exclude=["lemmatizer"])

    def __call__(self, text: str) -> list[str]:
        return next(self.pipe([text]))

    def pipe(self, texts: Sequence[str]) -> Iterator[list[str]]:
        """Annotate texts without truncation, using spaCy's own batching."""
        self._pipeline.max_length = max([self._pipeline.max_length, *map(len, texts)])
        for document in self._pipeline.pipe(texts):
            entities = [(span.text, span.label_) for span in document.ents]
            yield _format_annotation_lists(
                entities,
                (token.text for token in document if token.pos_ in KEYWORD_TAGS),
            )


class DictionaryModel:
    """Python implementation of the ``Dictionaries`` rules, as a baseline and a starting point for custom models."""

    def __init__(
        self, topic_terms: list[tuple], names: list[tuple], keywords: list[tuple]
    ):
        self._categories = list(
            dict.fromkeys(category for _, category, _ in sorted(topic_terms))
        )
        search_terms = [
            (term.lower(), category)
            for _, category, term in topic_terms
            if term and " " not in term
        ]
        self._topics_in = lru_cache(2**17)(
            lambda word: [category for term, category in search_terms if term in word]
        )
        self._keywords = {word.lower() for (word,) in keywords}
        self._names: dict[tuple[str, ...], list[tuple[str, str]]] = {}
        self._longest: dict[str, int] = {}
        for term, label in names:
            if tokens := tuple(_TOKEN_PATTERN.findall(term)):
                self._names.setdefault(tokens, []).append((term, label))
                self._longest[tokens[0]] = max(
                    len(tokens), self._longest.get(tokens[0], 0)
                )

    def __call__(self, text: str) -> list[str]:
        tokens = tuple(_TOKEN_PATTERN.findall(text))
        words = [token.lower() for token in tokens]
        scores = Counter(
            category for word in words for category in self._topics_in(word)
        )
        keywords = (
            token for token, word in zip(tokens, words) if word in self._keywords
        )
        return [
            *_format_annotation_lists(self._entities(tokens), keywords),
            max(self._categories, key=scores.__getitem__, default=None),
        ]

    def _entities(self, tokens: tuple[str, ...]) -> list[tuple[str, str]]:
        matches, last_match_end = [], 0
        for start, token in enumerate(tokens):
            if token in self._longest:
                for end in range(
                    min(start + self._longest[token], len(tokens)),
                    max(start, last_match_end),
                    -1,
                ):
                    if entries := self._names.get(tokens[start:end]):
                        matches += entries
                        last_match_end = end
                        break
        return matches


def make_dictionary_model_loader(
    lexicon: DataFrame,
    gazetteer: DataFrame,
    word_tags: DataFrame,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> Callable[[], DictionaryModel]:
    """Return a ``DictionaryModel`` loader for three lookup tables, each of which must be small enough to broadcast."""
    tables = [
        lexicon.select("priority", "category", "term"),
        gazetteer.select("term", "label"),
        word_tags.where(col("tag").isin(*KEYWORD_TAGS)).select("word"),
    ]
    if not all(LookupTable(table, broadcast_limit).is_small for table in tables):
        raise ValueError(
            "A dictionary is too large to be held by every worker. Join it with Dictionaries instead."
        )
    table_rows = [list(map(tuple, table.dropna().collect())) for table in tables]
    broadcast_tables = lexicon.sparkSession.sparkContext.broadcast(table_rows)
    return lambda: DictionaryModel(*broadcast_tables.value)
