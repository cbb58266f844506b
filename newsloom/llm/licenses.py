"""Licence detection with a trained paragraph classifier, using only DataFrame operations.

A sparse multinomial logistic regression over unigrams and bigrams assigns each paragraph a licence
family or the class ``unknown``. It is trained on augmented variants of the standard public licence
names and notices in ``license_templates.csv``, with ordinary corpus paragraphs as additional negative
examples, and calibrated on held-out examples. A prediction is confirmed if the paragraph contains
most of the n-grams of a template in the predicted family.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from importlib.resources import files
from itertools import pairwise, product
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    get,
    inline,
    lit,
    log,
    pmod,
    posexplode,
    size,
    split,
    xxhash64,
)

from newsloom.functions.expressions import (
    constant,
    constant_sql,
    pushdown_barrier,
    quoted,
)
from newsloom.workspace import write_and_read

UNKNOWN = "unknown"

# A line break ends a paragraph unless the next line starts in lower case, ignoring comment markers.
_PARAGRAPH_BREAK = r"\n(?![ \t*#/]*[a-z])"
# The templates are English, so words consist only of ASCII letters and digits.
_WORD = "[a-z0-9]+"
_STOP_WORDS = "a all an and any are as at be by for in is it of on or the this to was with you".split()
# Phrases that typically surround a licence name or notice in running text.
_CARRIER_PHRASES = {
    "name": (
        "{}",
        "Licensed under the {}",
        "Licensed under {}",
        "Released under the {}",
        "This work is licensed under a {}",
        "This software is distributed under the terms of the {}",
        "License: {}",
        "Copyright (c) the authors. All rights reserved. Available under the {}",
    ),
    "notice": ("{}",) * 7 + ("Copyright (c) the authors. {}",),
}
_VARIANTS_PER_CARRIER = 4
_WORD_DROPOUT_ODDS = 12
_MIN_HALF_LENGTH = 7
_TEMPERATURES = (0.3, 0.4, 0.5, 0.65, 0.8, 1.0, 1.25, 1.6, 2.0)
_UNKNOWN_LOGIT_SHIFTS = (-3.0, -2.0, -1.5, -1.0, -0.5, 0.0, 0.5, 1.0, 1.5, 2.0, 3.0)


class Template(NamedTuple):
    """Reference text for a licence ``family``. ``kind`` is 'name' for a licence name and 'notice' otherwise."""

    family: str
    kind: str
    text: str


@dataclass(frozen=True)
class LicenseModel:
    """One intercept per family, and one weight per family for each n-gram. The first family is ``unknown``."""

    families: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: Sequence[Template]


def standard_templates() -> list[Template]:
    """Load the built-in templates, including licence-like hard negatives labelled ``unknown``."""
    rows = csv.DictReader(
        files(__package__)
        .joinpath("license_templates.csv")
        .read_text("utf-8")
        .splitlines()
    )
    return [Template(**row) for row in rows]


def train(
    documents: DataFrame,
    templates: Sequence[Template] | None = None,
    max_background: int = 2000,
) -> LicenseModel:
    """Fit and calibrate the classifier, using at most ``max_background`` paragraphs of ``documents`` as negatives.

    Model size depends only on the templates. If the corpus is empty, training uses only the templates.
    """
    templates = templates or standard_templates()
    families = [
        UNKNOWN,
        *sorted({template.family for template in templates} - {UNKNOWN}),
    ]
    vocabulary = _build_vocabulary(templates)
    examples = _augment_templates(documents, templates, families).unionByName(
        _sample_negatives(documents, templates, max_background)
    )
    examples = write_and_read(
        examples.repartition(1).sortWithinPartitions("label", "grams", "held_out")
    )

    vectoriser = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, elasticNetParam=0.5, standardization=False
    )
    lr_model = estimator.setMaxIter(60).fit(
        vectoriser.transform(examples.filter("NOT held_out"))
    )
    ngram_coefficients = zip(
        vocabulary, lr_model.coefficientMatrix.toArray().T.tolist(), strict=True
    )
    weights = {
        ngram: coefficients
        for ngram, coefficients in ngram_coefficients
        if any(coefficients)
    }
    model = LicenseModel(
        families, lr_model.interceptVector.toArray().tolist(), weights, templates
    )
    return _calibrate(model, examples.filter("held_out"))


def detect_licenses(
    documents: DataFrame, model: LicenseModel, min_similarity: float = 0.7
) -> DataFrame:
    """Return one row per paragraph whose predicted class is a licence family. No shuffle is required.

    The columns are ``doc_id``, ``paragraph_no`` (zero-based), ``paragraph``, ``family``, ``probability``,
    ``unknown_probability``, ``similarity`` (the fraction of the closest template's n-grams found in the
    paragraph) and ``confirmed``. Ties are broken by the model's class order. Null and empty texts
    produce no rows, and duplicate input rows produce duplicate output rows.
    """
    paragraphs = documents.select(
        "doc_id",
        posexplode(split("text", _PARAGRAPH_BREAK)).alias("paragraph_no", "paragraph"),
    )
    scored_df = _with_ngrams(paragraphs, model.templates).select(
        "*", pushdown_barrier(_logits(model)).alias("logits")
    )
    best_index = expr("array_position(logits, array_max(logits)) - 1")
    predictions = scored_df.filter("array_max(logits) > logits[0]").withColumns(
        {
            "family": constant(model.families, "array<string>")[best_index],
            "probability": _probability("array_max(logits)"),
            "unknown_probability": _probability("logits[0]"),
        }
    )
    similarity_df = predictions.select(
        "*",
        pushdown_barrier(_similarity(model.templates, "own.family = family")).alias(
            "similarity"
        ),
    )
    return similarity_df.withColumn(
        "confirmed", col("similarity") >= min_similarity
    ).drop("grams", "logits")


def document_licenses(
    documents: DataFrame, model: LicenseModel, min_similarity: float = 0.7
) -> DataFrame:
    """Aggregate detections to one row per ``doc_id``, including null. Rows with the same id form one document.

    ``license`` is the most probable confirmed family, with its ``probability`` and ``similarity``, or
    ``unknown`` with nulls if there is none. ``families`` lists all confirmed families, and
    ``unconfirmed`` lists those with at least one unconfirmed prediction.
    """
    detections = detect_licenses(documents, model, min_similarity).unionByName(
        documents.select("doc_id"), allowMissingColumns=True
    )
    summary_df = detections.groupBy("doc_id").agg(
        expr(
            "max(struct(probability, similarity, family)) FILTER (WHERE confirmed) AS best"
        ),
        expr("sort_array(collect_set(family) FILTER (WHERE confirmed)) AS families"),
        expr(
            "sort_array(collect_set(family) FILTER (WHERE NOT confirmed)) AS unconfirmed"
        ),
    )
    license_sql = f"coalesce(best.family, '{UNKNOWN}') AS license"
    return summary_df.selectExpr(
        "doc_id",
        license_sql,
        "best.probability",
        "best.similarity",
        "families",
        "unconfirmed",
    )


def _is_content_word(word: str) -> bool:
    return word not in _STOP_WORDS


def _template_ngrams(text: str) -> list[str]:
    """Return a template's distinct unigrams and bigrams, excluding those made up entirely of stop words."""
    words = re.findall(_WORD, text.lower().replace("licence", "license"))
    bigrams = (
        " ".join(pair) for pair in pairwise(words) if any(map(_is_content_word, pair))
    )
    return sorted({*filter(_is_content_word, words), *bigrams})


def _build_vocabulary(templates: Sequence[Template]) -> list[str]:
    return sorted(
        {ngram for template in templates for ngram in _template_ngrams(template.text)}
    )


def _with_ngrams(paragraphs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Add a ``grams`` column with the template n-grams found in each ``paragraph``.

    Every vocabulary bigram contains a vocabulary word, so bigrams are only built around those words.
    """
    in_vocab_sql = f"IN ({', '.join(map(quoted, _build_vocabulary(templates)))})"
    words = expr(
        f"regexp_extract_all(replace(lower(paragraph), 'licence', 'license'), '{_WORD}', 0)"
    )
    positions_sql = f"filter(transform(words, (word, place) -> if(word {in_vocab_sql}, place, NULL)), place -> place IS NOT NULL)"
    left_bigram_sql = "get(words, place - 1) || ' ' || words[place]"
    right_bigram_sql = "words[place] || ' ' || get(words, place + 1)"
    candidates_sql = f"array({left_bigram_sql}, words[place], {right_bigram_sql})"
    ngrams = expr(
        f"filter(array_distinct(flatten(transform({positions_sql}, place -> {candidates_sql}))), gram -> gram {in_vocab_sql})"
    )
    tokenised_df = paragraphs.select("*", pushdown_barrier(words).alias("words"))
    return tokenised_df.select(
        *paragraphs.columns, pushdown_barrier(ngrams).alias("grams")
    )


def _logits(model: LicenseModel) -> Column:
    weights_sql = constant_sql(model.weights, "map<string, array<double>>")
    matched_weights_sql = f"filter(transform(grams, gram -> try_element_at({weights_sql}, gram)), own -> own IS NOT NULL)"
    intercepts_sql = constant_sql(model.intercepts, "array<double>")
    return expr(
        f"aggregate({matched_weights_sql}, {intercepts_sql}, (sums, own) -> zip_with(sums, own, (a, b) -> a + b))"
    )


def _probability(logit: str) -> Column:
    return expr(
        f"1 / aggregate(logits, 0D, (total, other) -> total + exp(other - {logit}))"
    )


def _similarity(templates: Sequence[Template], condition: str) -> Column:
    """Return the highest fraction of a template's n-grams in ``grams``, over templates ``own`` meeting ``condition``."""
    rows = [
        {"family": template.family, "grams": _template_ngrams(template.text)}
        for template in templates
    ]
    candidates_sql = f"filter({constant_sql(rows, 'array<struct<family string, grams array<string>>>')}, own -> {condition})"
    containment_sql = (
        "try_divide(size(array_intersect(own.grams, grams)), size(own.grams))"
    )
    return expr(f"array_max(transform({candidates_sql}, own -> {containment_sql}))")


def _augment_with_halves(text: str) -> list[str]:
    """Return the text, plus its two halves if it is long, since long notices often span paragraphs."""
    words = text.split()
    middle = len(words) // 2
    return (
        [text, " ".join(words[:middle]), " ".join(words[middle:])]
        if middle >= _MIN_HALF_LENGTH
        else [text]
    )


def _augment_templates(
    documents: DataFrame, templates: Sequence[Template], families: list[str]
) -> DataFrame:
    """Generate variants of each template in each carrier phrase: one unchanged, the rest with word dropout.

    The last variant is held out. An equal number of empty ``unknown`` examples is added so that
    ordinary prose is represented even when the corpus provides few negatives.
    """
    rows = [
        {"label": families.index(template.family), "text": carrier.format(text)}
        for template in templates
        for text in _augment_with_halves(template.text)
        for carrier in _CARRIER_PHRASES[template.kind]
    ]
    rows += [{"label": families.index(UNKNOWN), "text": ""}] * len(rows)
    variants_df = documents.sparkSession.range(
        _VARIANTS_PER_CARRIER, numPartitions=1
    ).select(
        col("id").alias("variant"),
        posexplode(constant(rows, "array<struct<label int, text string>>")),
    )
    keep_word_sql = (
        f"variant = 0 OR pmod(xxhash64(pos, variant, place), {_WORD_DROPOUT_ODDS}) > 0"
    )
    paragraph_sql = f"array_join(filter(split(col.text, ' '), (word, place) -> {keep_word_sql}), ' ') AS paragraph"
    augmented_df = variants_df.selectExpr(
        "col.label", f"variant = {_VARIANTS_PER_CARRIER - 1} AS held_out", paragraph_sql
    )
    return _with_ngrams(augmented_df, templates).drop("paragraph")


def _sample_negatives(
    documents: DataFrame, templates: Sequence[Template], max_samples: int
) -> DataFrame:
    """Hash-sample one paragraph each from up to ``max_samples`` documents, dropping any similar to a licence template."""
    sampled_df = documents.filter(
        pmod(xxhash64("text"), lit(documents.count() + 1)) < 2 * max_samples
    )
    paragraphs = split("text", _PARAGRAPH_BREAK)
    paragraph_df = sampled_df.select(
        get(paragraphs, pmod(F.hash("text"), size(paragraphs))).alias("paragraph")
    ).dropna()
    candidates_df = _with_ngrams(
        paragraph_df.distinct().orderBy(xxhash64("paragraph")).limit(max_samples),
        templates,
    )
    negatives_df = candidates_df.filter(
        _similarity(templates, f"own.family != '{UNKNOWN}'") < 0.5
    )
    return negatives_df.selectExpr(
        "0 AS label",
        f"pmod(hash(paragraph), {_VARIANTS_PER_CARRIER}) = 0 AS held_out",
        "grams",
    )


def _calibrate(model: LicenseModel, held_out_df: DataFrame) -> LicenseModel:
    """Grid-search and apply the temperature and ``unknown`` logit shift that minimise held-out log loss."""
    grid = [
        {"temperature": t, "shift": shift}
        for t, shift in product(_TEMPERATURES, _UNKNOWN_LOGIT_SHIFTS)
    ]
    scored_df = held_out_df.select(
        "label", pushdown_barrier(_logits(model)).alias("raw")
    )
    grid_df = scored_df.select(
        "*", inline(constant(grid, "array<struct<temperature double, shift double>>"))
    ).withColumn(
        "logits",
        expr(
            "transform(raw, (logit, place) -> logit / temperature + if(place = 0, shift, 0))"
        ),
    )
    losses = grid_df.groupBy("temperature", "shift").agg(
        avg(-log(_probability("logits[label]"))).alias("loss")
    )
    temperature, shift, _ = losses.orderBy("loss", "temperature", "shift").first()
    intercepts = [intercept / temperature for intercept in model.intercepts]
    intercepts[0] += shift
    weights = {
        ngram: [weight / temperature for weight in coefficients]
        for ngram, coefficients in model.weights.items()
    }
    return replace(model, intercepts=intercepts, weights=weights)
