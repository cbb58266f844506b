"""Test the run-length index and passage deduplication against brute force."""

import random
import tracemalloc
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsloom.llm import passage_routes
from newsloom.llm.arrays import flatten
from newsloom.llm.passage_routes import plan_routes
from newsloom.llm.repeats import find_repeats, remove_repeats
from newsloom.llm.run_length_index import RunLengthIndex, build_suffix_array
from tests.helpers import as_multiset, drop_shuffle_output, records, rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)

short_byte_strings = st.lists(
    st.sampled_from([b"\x00", b"\xff", b"a", b"ab", b"abababab", b"c"]), max_size=30
).map(b"".join)


def deduplicate_brute_force(input_rows, window):
    """Yield each row's id, duplicate spans and the bytes remaining after deduplication."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in input_rows]
    min_doc_id_by_window = {}
    for doc_id, data in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(data) - window + 1):
            min_doc_id_by_window.setdefault(data[start : start + window], doc_id)
    for doc_id, data in encoded_rows:
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if (
                doc_id is not None
                and min_doc_id_by_window[data[start : start + window]] < doc_id
            ):
                duplicate_mask[start : start + window] = True
        runs = [
            list(positions)
            for is_duplicate, positions in groupby(
                range(len(data)), duplicate_mask.item
            )
            if is_duplicate
        ]
        yield doc_id, tuple((run[0], run[-1] + 1) for run in runs), np.frombuffer(
            data, np.uint8
        )[~duplicate_mask].tobytes()


def assert_matches_brute_force(df, input_rows, window):
    result_rows = records(find_repeats(df, window))
    actual = [
        (
            row["doc_id"],
            tuple(tuple(span.values()) for span in row["spans"]),
            row["kept"],
        )
        for row in result_rows
    ]
    assert as_multiset(actual) == as_multiset(
        list(deduplicate_brute_force(input_rows, window))
    )


@settings(max_examples=300, deadline=None)
@given(text=short_byte_strings, query=short_byte_strings, cap=st.integers(1, 30))
def test_matching_statistics_return_longest_match(text, query, cap):
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8))
    assert suffix_array.tolist() == sorted(
        range(len(text) + 1), key=lambda start: text[start:]
    )
    index = RunLengthIndex(np.frombuffer(text, np.uint8), suffix_array)
    lengths, positions = index.matching_statistics(np.frombuffer(query, np.uint8), cap)
    assert len(lengths) == len(query)
    for start, (length, position) in enumerate(zip(lengths, positions, strict=True)):
        assert length == max(
            size
            for size in range(min(cap, len(query) - start) + 1)
            if query[start:][:size] in text
        )
        assert text[position : position + length] == query[start : start + length]


def test_index_size_is_nearly_constant_for_repeated_text():
    single_copy, many_copies = (
        np.frombuffer(generate_text(1, 300).encode() * n_copies, np.uint8)
        for n_copies in (1, 50)
    )
    assert (
        RunLengthIndex(many_copies, build_suffix_array(many_copies)).n_runs
        <= RunLengthIndex(single_copy, build_suffix_array(single_copy)).n_runs + 10
    )


def test_matches_brute_force_on_edge_cases_and_sample_corpus(spark, data_root):
    edge_cases = edge_case_rows()
    passage = generate_text("shared", 30)
    input_rows = [
        *edge_cases,
        *((100 + i, text) for i, (_, text) in enumerate(edge_cases)),
        *enumerate(load_sample_texts(data_root), 1000),
        (-(2**63), "<" + passage[:49] + ">" + passage[100:150]),
        (2**63 - 1, passage),
        (50, generate_text("split", 30)[:40]),
        (51, generate_text("split", 30)[40:80]),
        (52, generate_text("split", 30)),
    ]
    assert_matches_brute_force(
        with_conflicting_columns(
            documents(spark, input_rows), "spans", "kept", "start", "row_key"
        ),
        input_rows,
        50,
    )


@pytest.mark.parametrize("window", [8, 21, 50])
def test_matches_brute_force_on_overlapping_fragments(spark, window):
    rng = random.Random(window)
    source = generate_text("source", 150) + "ha" * 60
    starts_by_doc = [[rng.randrange(len(source)) for _ in range(4)] for _ in range(500)]
    texts = [
        "".join(
            source[start : start + rng.randint(1, 2 * window)] for start in doc_starts
        )
        for doc_starts in starts_by_doc
    ]
    input_rows = list(zip(rng.sample(range(10**6), len(texts)), texts, strict=True))
    assert_matches_brute_force(documents(spark, input_rows), input_rows, window)


def test_line_shared_by_all_documents_does_not_cause_skew(spark):
    line = generate_text("common", 20)
    input_rows = [
        (doc_id, f"{generate_text(doc_id, 12)} {line} {generate_text(-doc_id - 1, 12)}")
        for doc_id in range(1500)
    ]
    df = documents(spark, input_rows).repartition(12)
    assert_matches_brute_force(df, input_rows, 50)
    bytes_by_shard = Counter()
    for route in records(
        plan_routes(df.selectExpr("doc_id", "binary(text) AS text"), 50)
    ):
        bytes_by_shard[route["home"]] += route["end"] - route["start"]
    assert max(bytes_by_shard.values()) < bytes_by_shard.total() / 6


def test_duplicates_at_hot_anchor_are_colocated_with_earlier_occurrence(spark):
    rng = random.Random(0)
    source_texts = [generate_text(i, 120).encode() for i in range(3)]
    texts = {
        i: rng.choice(source_texts)[rng.randrange(200) :]
        for i in rng.sample(range(10**6), 150)
    }
    df = documents(
        spark, [(i, text.decode()) for i, text in texts.items()] * 2
    ).repartition(8)
    routes_df = plan_routes(
        df.selectExpr("doc_id", "binary(text) AS text"), 50, portion=8
    )
    routes = routes_df.collect()

    def iter_windows(is_query):
        for route in (route for route in routes if route["is_query"] == is_query):
            for start in range(route["start"], route["end"] - 49):
                yield route["doc_id"], start, (
                    route["home"],
                    texts[route["doc_id"]][start : start + 50],
                )

    min_indexed_doc_ids = {
        window: doc_id
        for doc_id, _, window in sorted(iter_windows(False), reverse=True)
    }
    matched_positions = {
        (doc_id, start)
        for doc_id, start, window in iter_windows(True)
        if min_indexed_doc_ids.get(window, doc_id) < doc_id
    }
    positions = [
        (doc_id, start)
        for doc_id in sorted(texts)
        for start in range(len(texts[doc_id]) - 49)
    ]
    min_doc_id_by_window = {
        texts[doc_id][start : start + 50]: doc_id
        for doc_id, start in reversed(positions)
    }
    assert matched_positions == {
        (doc_id, start)
        for doc_id, start in positions
        if min_doc_id_by_window[texts[doc_id][start : start + 50]] < doc_id
    }

    assert drop_shuffle_output(spark) >= 3
    assert as_multiset(routes_df.collect()) == as_multiset(routes)


def test_peak_memory_per_anchor_is_independent_of_duplicate_count():
    def generate_batches(n_batches):
        for batch_start in range(0, 1000 * n_batches, 1000):
            contexts = passage_routes._to_structured_array(
                passage_routes._CONTEXT_DTYPE,
                np.ones(1000),
                1,
                1,
                0,
                batch_start + np.arange(1000),
            )
            yield pa.record_batch({"contexts": [contexts.tobytes()], "routes": [b""]})

    def measure_peak_bytes(n_batches):
        tracemalloc.start()
        reducer_output = passage_routes._route_reduce_side(
            50, 1000, 4, generate_batches(n_batches)
        )
        n_queries = sum(
            flatten(packed_routes, passage_routes._ROUTE_DTYPE)[0]["is_query"].sum()
            for _, packed_routes in reducer_output
        )
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert n_queries == 1000 * n_batches - 1
        return peak

    assert 1.5 * measure_peak_bytes(20) > measure_peak_bytes(500)


def test_periodic_text_is_indexed_only_once(spark):
    df = documents(spark, [(1, "ha ho " * 100_000), (2, "ha ho " * 50_000)])
    routes = records(plan_routes(df.selectExpr("doc_id", "binary(text) AS text"), 50))
    assert (
        50
        <= sum(
            route["end"] - route["start"] for route in routes if not route["is_query"]
        )
        < 2_000
    )
    assert dict(rows(remove_repeats(df).selectExpr("doc_id", "length(text)"))) == {
        1: 600_000,
        2: 0,
    }


def test_remove_repeats_respects_utf8_boundaries_and_preserves_columns(spark):
    # The characters before the passage share their last UTF-8 byte, and those after it share their first.
    passage = generate_text("shared", 20)
    df = with_conflicting_columns(
        documents(
            spark, [(1, f"é{passage}ä"), (2, f"<ѩ{passage}ö>"), (3, None), (4, "")]
        ),
        "kept",
    )
    result_df = remove_repeats(df)
    assert result_df.columns == df.columns
    expected = [(f"é{passage}ä", "mine"), ("<>", "mine"), (None, "mine"), ("", "mine")]
    assert rows(result_df.orderBy("doc_id").select("text", "kept")) == expected
