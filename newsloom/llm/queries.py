"""Queries that run the corpus operators with production settings on a directory of ``<table>.parquet`` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from newsloom.llm import (
    byte_pairs,
    language,
    licenses,
    packing,
    quality,
    repeats,
    simhash,
    token_counts,
    top_k,
)
from newsloom.llm.url_filter import apply_url_rules
from newsloom.operators.partitioning import ensure_min_partitions

COUNTING_VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
PACKING_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1
QUALITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
ENCODING_RANKS = "byte_bpe_50k.tiktoken"
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

_N_BYTES_SQL = "bigint(coalesce(octet_length(text), 0))"


def _table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    return ensure_min_partitions(
        spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by 50-byte substrings of an earlier document, and hash the remaining bytes."""
    return repeats.find_repeats(
        _table(spark, data_dir, "documents", "doc_id", "text"), min_bytes=50
    ).selectExpr(
        "doc_id",
        f"{_N_BYTES_SQL} AS n_bytes",
        f"{_N_BYTES_SQL} - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and the smallest id in its component (Hamming distance <= 4)."""
    documents = _table(spark, data_dir, "documents", "doc_id", "text")
    groups = simhash.near_duplicate_groups(documents, shingle_words=4, max_distance=4)
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def token_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, whether it exceeds 1,024, and how many characters fit within that limit."""
    documents = _table(spark, data_dir, "documents", "doc_id", "text")
    counts_df = token_counts.count_tokens(documents, COUNTING_VOCABULARY, TOKEN_LIMIT)
    return counts_df.selectExpr(
        "doc_id",
        f"{_N_BYTES_SQL} AS n_bytes",
        "n_tokens",
        "over_limit",
        "chars_within_limit",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return the position of each chunk."""
    documents = _table(spark, data_dir, "documents", "doc_id", "text")
    chunks = packing.chunk_documents(
        documents, PACKING_VOCABULARY, SEQUENCE_TOKENS, END_ID, with_ids=False
    )
    return packing.pack(chunks, SEQUENCE_TOKENS)


def license_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families declared in each document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return licenses.document_licenses(documents, licenses.train(documents))


def fertility_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, tokeniser fertility and whether it passes the quality rules for training."""
    metrics_df = quality.measure(
        _table(spark, data_dir, "documents", "doc_id", "text", "lang"),
        QUALITY_VOCABULARIES,
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    fertility_cols = (
        "reason",
        "band",
        "script",
        "chars_per_token",
        "fallback_share",
        "token_entropy",
    )
    return quality.apply_quality_rules(metrics_df.drop("text")).select(
        "doc_id", *count_cols, "base_failed", "kept", *fertility_cols
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and of the bytes they decode to."""
    return byte_pairs.round_trip(
        _table(spark, data_dir, "documents", "doc_id", "text"), ENCODING_RANKS
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training to measure accuracy."""
    held_out = expr("crc32(cast(doc_id AS string)) % 4 <=> 2")
    documents = _table(
        spark, data_dir, "documents", "doc_id", "text", "lang"
    ).withColumn("held_out", held_out)
    references = language.learn_references(documents.filter("NOT held_out"))
    return language.identify_languages(documents, references).select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours of every hundredth embedding by inner product, quantising to steps of 1/1024."""
    embeddings = _table(spark, data_dir, "embeddings", "vec_id", "embedding")
    vectors = embeddings.select(
        "vec_id", top_k.quantise("embedding", 1024).alias("weights")
    )
    return top_k.search(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed and which rule matched. URLs that match no rule are allowed."""
    return apply_url_rules(
        _table(spark, data_dir, "pages", "page_id", "url"), URL_RULES
    ).drop("url")
