"""Corpus preparation pipeline: turn raw documents into a packed training sequence layout.

Each stage takes the session, the previous stage's output, and the tables directory. All stages
except the last preserve their input columns. The first stage drops null and empty texts, but every
stage also handles them, along with duplicate rows and empty tables, as documented by its operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from newsloom.llm import language, packing, quality, repeats, simhash
from newsloom.llm.queries import (
    END_ID,
    PACKING_VOCABULARY,
    QUALITY_VOCABULARIES,
    SEQUENCE_TOKENS,
)
from newsloom.operators.partitioning import ensure_min_partitions
from newsloom.workspace import new_workspace, releasing_intermediates, write_and_read


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's labelled languages.

    If the corpus has no labels to use as references, only documents containing no letters are dropped.
    """
    references = language.learn_references(docs)
    if not references:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return language.filter_by_language_score(ensure_min_partitions(docs), references)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or a tokenisation outlier for its language."""
    return quality.filter_by_quality(ensure_min_partitions(docs), QUALITY_VOCABULARIES)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash near-duplicate group. Identical rows are deduplicated too."""
    return simhash.drop_near_duplicates(
        ensure_min_partitions(docs), shingle_words=4, max_distance=4
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, recompute ``n_chars``, and drop rows left empty."""
    deduplicated = repeats.remove_repeats(ensure_min_partitions(docs), min_bytes=50)
    return deduplicated.withColumn("n_chars", length("text").cast("bigint")).filter(
        "n_chars > 0"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its position in a sequence. Null text yields only the end token."""
    chunks = packing.chunk_documents(
        ensure_min_partitions(docs),
        PACKING_VOCABULARY,
        SEQUENCE_TOKENS,
        END_ID,
        with_ids=False,
    )
    return packing.pack(chunks, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to the shared workspace and reading it back."""
    workspace = new_workspace(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        with releasing_intermediates(spark):
            docs = write_and_read(stage(spark, docs, sf_dir), f"{workspace}/{name}")
    return docs
