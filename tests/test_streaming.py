"""Tests for streaming jobs across micro-batch boundaries and when a batch fails after writing its outputs."""

import json
from collections import Counter
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from newsloom.streaming.coverage import (
    CompanyMentions,
    CoverageWaves,
    SourceActivity,
    TopicTrend,
)
from newsloom.streaming.ingest import LandItems, RetryRecovery
from newsloom.streaming.queries import stream_star_upsert
from newsloom.streaming.warehouse import CurateHistory, LatestArticles, StarUpsert
from newsloom.warehouse.dimensions import DIMENSIONS, NAME_COLUMNS
from tests import small_feed
from tests.helpers import as_multiset, data_files, frame, records, rows, run_library_sql
from tests.small_feed import START, item, make_response


def run_with_crash(job, *batches):
    """Run the job on each batch in order. The last batch fails once after all its writes, so Spark replays it."""
    input_path = f"{job.folder}/inbox"
    original_process = job.process

    def run_stream():
        job.start(
            job.spark.readStream.schema(batches[0].schema).parquet(input_path)
        ).awaitTermination()

    def process_then_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise OSError("made-up outage")

    for batch_df in batches:
        batch_df.write.parquet(input_path, "append")
        if batch_df is batches[-1]:
            job.process = process_then_fail
            with pytest.raises(StreamingQueryException, match="made-up outage"):
                run_stream()
            job.process = original_process
        run_stream()
    return job.read()


def make_item_batches(spark, *batches):
    return [small_feed.items(spark, batch) for batch in batches]


def lines(spark, *texts):
    return frame(spark, "line string", [(text,) for text in texts])


def record(*author_names):
    authors = [{"name": name} for name in author_names]
    return json.dumps(
        {"id": 1, "summary": "A star", "news_site": "Alpha", "authors": authors}
    )


def test_landing_deduplicates_items_and_pages(spark, tmp_path):
    first = [
        make_response(1, [{"id": 1}, {"title": "no id"}]),
        make_response(2, page_offset=4, body="<html>"),
    ]
    second = [
        make_response(3, [{"id": 2}]),
        make_response(4, [{"id": 1}, {}, {"id": 3}], page_offset=4),
    ]
    batches = [small_feed.responses(spark, responses) for responses in (first, second)]
    landed_df = run_with_crash(LandItems(spark, str(tmp_path)), *batches)
    assert as_multiset(landed_df.select("id", "response_id")) == as_multiset(
        [(1, 1), (None, 1), (3, 4)]
    )
    assert rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("response_id", "body")
    ) == [(2, "<html>")]


def test_retries_are_matched_across_batches(spark, tmp_path):
    def make_response_at(response_id, minutes, status_code, page_offset=0):
        fetched_at = START + timedelta(minutes=minutes)
        return make_response(
            response_id,
            None,
            status_code,
            page_offset=page_offset,
            fetched_at=fetched_at,
        )

    batches = [
        small_feed.responses(
            spark,
            [
                make_response_at(1, 0, 429),
                make_response_at(2, 0, 200),
                make_response_at(3, 0, 429, 4),
            ],
        ),
        small_feed.responses(spark, [make_response_at(9, 10, 200)]),
        small_feed.responses(
            spark,
            [
                make_response_at(5, 10, 200),
                make_response_at(6, 11, 200, 4),
                make_response_at(7, 11, 429),
            ],
        ),
    ]
    matched_df = run_with_crash(RetryRecovery(spark, str(tmp_path)), *batches).select(
        "response_id", "retry_id", "wait_ms"
    )
    assert sorted(rows(matched_df)) == [
        (1, 5, 600_000),
        (3, None, None),
        (7, None, None),
    ]


def test_retry_matching_splits_skewed_page_across_tasks(
    spark, many_partitions, tmp_path
):
    attempts = [
        (seq, 200 if seq % 7 == 6 else 429, timedelta(milliseconds=50 * seq))
        for seq in range(2_100)
    ]
    responses = [
        make_response(seq, None, status, fetched_at=START + delay)
        for seq, status, delay in attempts
    ]
    matched_df = run_with_crash(
        RetryRecovery(spark, str(tmp_path)), small_feed.responses(spark, responses)
    )
    expected = [
        (seq, seq + 6 - seq % 7, 50 * (6 - seq % 7))
        for seq, status, _ in attempts
        if status == 429
    ]
    assert (
        sorted(rows(matched_df.select("response_id", "retry_id", "wait_ms")))
        == expected
    )
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in data_files(tmp_path / "requests")
        )
        < len(expected) / 2
    )


def test_history_ingests_each_line_exactly_once(spark, dictionaries, tmp_path):
    job = CurateHistory(spark, str(tmp_path), dictionaries)
    history_df = run_with_crash(
        job,
        lines(spark, record("Ana")),
        lines(spark, record("Ana"), record("Ben"), "null"),
    )
    assert as_multiset(history_df.select("author_name", "category")) == {
        ("Ana", "astronomy"): 2,
        ("Ben", "astronomy"): 1,
    }
    assert rows(spark.read.parquet(f"{tmp_path}/quarantine").select("line")) == [
        ("null",)
    ]


def test_older_revision_does_not_overwrite_latest(spark, tmp_path):
    newest = item(5, None, updated_at="2025-02-01")
    undated = item(9, None, updated_at="junk")
    older = item(1, None)
    batches = make_item_batches(spark, [newest], [undated, older])
    latest_df = run_with_crash(LatestArticles(spark, str(tmp_path)), *batches)
    fetch_times = [START + timedelta(minutes=minutes) for minutes in (1, 9)]
    assert rows(latest_df.select("ingest_seq", "first_fetched", "last_fetched")) == [
        (5, *fetch_times)
    ]
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_star_upsert_preserves_surrogate_keys_and_accumulates_counts(
    spark, dictionaries, tmp_path
):
    job = StarUpsert(spark, str(tmp_path), dictionaries.lexicon)
    facts_df = run_with_crash(
        job, lines(spark, record("Zed", None)), lines(spark, record("Ana", "Zed"))
    )
    assert sorted(rows(facts_df)) == [
        ("Ana", "Alpha", "astronomy", 2, 1, 1, 1),
        ("Zed", "Alpha", "astronomy", 1, 1, 1, 2),
    ]


def test_star_upsert_counts_all_landed_bylines(spark, folder, database):
    facts = records(stream_star_upsert(spark, folder))
    expected = Counter(
        names
        for names in rows(
            run_library_sql(database, "landed_bylines").select(NAME_COLUMNS)
        )
        if None not in names
    )
    actual = [
        (tuple(fact[name] for name in NAME_COLUMNS), fact["author_count"])
        for fact in facts
    ]
    assert sorted(actual) == sorted(expected.items())
    for dimension in DIMENSIONS:
        ids, names = zip(
            *{(fact[dimension.key], fact[dimension.column]) for fact in facts}
        )
        assert len(set(ids)) == len(set(names)) == len(ids) and None not in ids


def test_topic_trend_deduplicates_redelivered_ids(spark, dictionaries, tmp_path):
    first_batch = [item(2, 1, summary=3), item(1, 1), item(3, None, names=[])]
    batches = make_item_batches(
        spark,
        first_batch,
        [item(1, 1)],
        [item(4, None), item(5, 2, names=["Ana", None])],
    )
    trend_df = run_with_crash(
        TopicTrend(spark, str(tmp_path), dictionaries.lexicon), *batches
    )
    assert rows(trend_df) == [(datetime(2025, 1, 1), "science", 3)]
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    )


def test_late_and_undated_articles_are_diverted(spark, tmp_path):
    lateness_cutoff = datetime(2025, 1, 8)
    late_item = item(2, 2, None, fetched_at=lateness_cutoff + timedelta(microseconds=1))
    batches = make_item_batches(
        spark,
        [item(1, 1, None, fetched_at=lateness_cutoff)],
        [late_item, item(3, 3, published_at="soon")],
    )
    assert rows(run_with_crash(SourceActivity(spark, str(tmp_path)), *batches)) == [
        (date(2025, 1, 1), None, 1, 1)
    ]
    assert dict(
        rows(spark.read.parquet(f"{tmp_path}/diverted").select("id", "reason"))
    ) == {2: "late", 3: "undated"}


def test_window_counts_accumulate_across_batches(spark, dictionaries, tmp_path):
    batches = make_item_batches(
        spark,
        [item(1, 1), item(2, 2)],
        [item(3, 3, fetched_at=START + timedelta(days=6))],
    )
    windows_df = run_with_crash(
        CompanyMentions(spark, str(tmp_path), dictionaries.gazetteer), *batches
    )
    assert rows(windows_df) == [(START, "NASA", 3)]


def test_late_article_merges_adjacent_coverage_waves(spark, dictionaries, tmp_path):
    def make_items_for_days(*days):
        return [item(day, day, published_at=f"2025-01-{day:02d}") for day in days]

    batches = make_item_batches(
        spark, make_items_for_days(2, 4, 9), make_items_for_days(1, 3)
    )
    waves_df = run_with_crash(
        CoverageWaves(spark, str(tmp_path), dictionaries.gazetteer), *batches
    )
    assert sorted(rows(waves_df)) == [
        ("NASA", datetime(2025, 1, 1), datetime(2025, 1, 4), 4, 4),
        ("NASA", datetime(2025, 1, 9), datetime(2025, 1, 9), 1, 1),
    ]
