"""Test the built-in corpus queries and the pipeline on sample and empty tables."""

import inspect
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest
import xxhash

import corpus_pipeline
from newsloom.definitions import get_query_sql
from newsloom.llm import queries
from newsloom.workspace import write_and_read
from tests.helpers import as_multiset, frame, records, rows
from tests.llm.corpus import (
    reference_token_ids,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

QUERIES = [
    query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
]
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def samples(data_root):
    return str(data_root / "sf0.01")


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.nearest_vectors])
def test_query_matches_reference_sql(spark, samples, query):
    with duckdb.connect() as connection:
        for table in ("pages", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{samples}/{table}.parquet'"
            )
        expected = connection.sql(get_query_sql(query)).to_arrow_table()
    result_df = query(spark, samples)
    assert result_df.columns == expected.column_names and as_multiset(
        result_df
    ) == as_multiset(expected)


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_produce_empty_results(spark, samples, tmp_path, query):
    for table in ("documents", "pages", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{samples}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    assert records(query(spark, str(tmp_path))) == []


def test_queries_compute_expected_derived_columns(spark, tmp_path):
    def hash_text(text):
        return sha256(text.encode()).hexdigest()

    long_word = "é" * 25
    input_rows = [
        (1, long_word, None, None, None),
        (2, f"A{long_word} b", None, None, None),
        (3, None, None, None, None),
    ]
    frame(spark, DOCUMENT_SCHEMA, input_rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    passages, groups, budgets, round_trips = (
        sorted(rows(query(spark, str(tmp_path))))
        for query in (
            queries.repeated_passages,
            queries.simhash_groups,
            queries.token_budgets,
            queries.byte_pair_round_trip,
        )
    )
    ids = reference_token_ids(queries.COUNTING_VOCABULARY, long_word)
    empty_hash = hash_text("")
    assert passages == [
        (1, 50, 0, 0, hash_text(long_word)),
        (2, 53, 50, 1, hash_text("A b")),
        (3, 0, 0, 0, empty_hash),
    ]
    assert groups[::2] == [
        (1, xxhash.xxh64_hexdigest(long_word.encode(), 42), 1),
        (3, "0" * 16, 3),
    ]
    assert budgets[::2] == [(1, 50, len(ids), False, 25), (3, 0, 0, False, 0)]
    assert round_trips[::2] == [
        (1, len(ids), hash_text(" ".join(map(str, ids))), hash_text(long_word)),
        (3, 0, empty_hash, empty_hash),
    ]


def test_language_identification_is_accurate_on_held_out_documents(spark, samples):
    labels_df = spark.read.parquet(f"{samples}/documents.parquet")
    predictions = records(
        queries.document_languages(spark, samples)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert len(predictions) > 200 and sum(
        row["lang_pred"] == row["lang"] for row in predictions
    ) > 0.97 * len(predictions)


def test_quality_filter_agrees_with_labels_when_base_rules_pass(spark, samples):
    labels_df = spark.read.parquet(f"{samples}/labels.parquet")
    confusion_matrix = as_multiset(
        queries.fertility_quality(spark, samples)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")["quality", "kept"]
    )
    assert (
        confusion_matrix[1, True] > 100 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 4 * confusion_matrix[0, True]
    )


def test_each_pipeline_stage_produces_expected_output(spark):
    texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(30)} | {
        30: generate_text(30, 4000)
    }
    unchanged_texts = dict(texts)
    texts |= {
        31: None,
        32: "12 34",
        33: "kalo mine",
        34: texts[30] + " su",
        35: generate_text(35, 200) + "Q" + texts[3][:400],
    }
    df = frame(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, "aa", None, len(text or "")) for doc_id, text in texts.items()],
    )
    df, dropped_ids_by_stage = (
        with_conflicting_columns(df, "score", "kept", "fingerprint", "spans", "length"),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, df = df, write_and_read(stage(spark, df, ""))
        assert df.dtypes == previous_df.dtypes
        dropped_ids_by_stage.append(
            {row["doc_id"] for row in records(previous_df)}
            - {row["doc_id"] for row in records(df)}
        )
    assert dropped_ids_by_stage == [{31, 32}, {33}, {34}, set()]

    expected_texts = unchanged_texts | {35: generate_text(35, 200) + "Q"}
    assert as_multiset(df["doc_id", "text", "n_chars"]) == as_multiset(
        [(doc_id, text, len(text)) for doc_id, text in expected_texts.items()]
    )
    token_counts_df = (
        corpus_pipeline.STAGES[-1][1](spark, df, "").groupBy("doc_id").sum("length")
    )
    assert as_multiset(token_counts_df) == as_multiset(
        [
            (n, len(reference_token_ids(queries.PACKING_VOCABULARY, text)) + 1)
            for n, text in expected_texts.items()
        ]
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_pipeline_stage_handles_edge_case_rows(spark, name, stage):
    df = frame(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, None, None, None) for doc_id, text in edge_case_rows()],
    )
    assert {None, 5, 12} <= {row["doc_id"] for row in records(stage(spark, df, ""))}
