"""End-to-end pipeline tests covering outputs, preservation of existing data and resuming runs."""

import json
from datetime import datetime

import pytest

from newsloom.plans.analysis import analyse
from newsloom.plans.ingest import IngestReport, ingest, validate
from newsloom.plans.refresh import EmptyFeedError, RefreshPipeline, run_stages
from newsloom.schemas import FEED_TYPES, ITEM_FIELDS, TABLE_SCHEMAS
from newsloom.sources.articles import deduplicate_articles
from newsloom.sources.feed import filter_completed_runs
from newsloom.warehouse.queries import STANDARD_STATEMENTS
from newsloom.warehouse.star import create_star
from newsloom.warehouse.views import Warehouse
from newsloom.workspace import unique_name
from tests import small_feed
from tests.helpers import as_multiset, data_files, frame, rows
from tests.small_feed import make_response

EXPECTED_INVENTORY = [
    ("landing", 9, 9),
    ("history", 8, 8),
    ("dim_author", 3, 3),
    ("dim_site", 3, 3),
    ("dim_category", 3, 3),
    ("fact_news", 4, 6),
    ("trend_month_of_year", 4, 8),
    ("trend_calendar_month", 5, 8),
    ("active_sources", 3, 8),
    ("influential_sources", 2, 7),
]


def read_landed_records(folder):
    return [
        json.loads(line)
        for path in data_files(folder)
        for line in path.read_bytes().splitlines()
    ]


def test_ingest_overwrites_only_partitions_with_new_data(spark, tmp_path):
    landing_path = tmp_path / "landing"

    def run_ingest(*responses):
        return ingest(
            small_feed.responses(spark, responses),
            str(landing_path),
            f"{tmp_path}/lost",
            list(FEED_TYPES),
        )

    article = {"id": 1, "title": "first", "image": {"ratio": 1.5}}
    report = run_ingest(
        make_response(1, [article, {"id": 1}]),
        make_response(2, [{"id": 1}], feed="blogs"),
        make_response(3, feed="reports"),
    )
    assert report == IngestReport({"article": 1, "blog": 1, "report": 0}, lost_pages=1)
    metadata = {"type": "article", "_origin": {"feed": "articles", "response_id": 1}}
    assert read_landed_records(landing_path / "type=article") == [
        {**dict.fromkeys(ITEM_FIELDS), **article, **metadata}
    ]

    article_files = data_files(landing_path / "type=article")
    run_ingest(make_response(1, []), make_response(2, [{"id": 2}], feed="blogs"))
    assert data_files(landing_path / "type=article") == article_files
    assert [
        record["id"] for record in read_landed_records(landing_path / "type=blog")
    ] == [2]

    all_files = data_files(landing_path)
    assert not any(run_ingest(make_response(1, [None])).records.values())
    assert data_files(landing_path) == all_files


def test_validation_separates_clean_from_quarantined_lines(spark, tmp_path):
    valid_record = {"id": 1, "published_at": "2025-01-01", "authors": [None]}
    # The last line is deliberately truncated.
    lines = [
        (1, "a", json.dumps(valid_record)),
        (2, "b", json.dumps(valid_record)),
        (3, "b", '{"id": '),
    ]
    validate(
        frame(spark, TABLE_SCHEMAS["landing_lines"], lines),
        f"{tmp_path}/clean",
        f"{tmp_path}/quarantine",
    )
    assert read_landed_records(tmp_path / "clean") == [valid_record]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "line", "status"
    )
    assert dict(rows(quarantined_df)) == {
        lines[1][2]: "repeated_id",
        lines[2][2]: "malformed",
    }


def test_analysis_returns_sorted_reports(spark, dictionaries, tmp_path):
    ingest(small_feed.responses(spark), f"{tmp_path}/landing", f"{tmp_path}/lost")
    (tmp_path / "landing" / "stray.json").write_text("made-up text that is no JSON\n")
    star_schema = create_star(spark)
    reports = analyse(
        f"{tmp_path}/landing",
        f"{tmp_path}/history",
        star_schema,
        dictionaries,
        f"{tmp_path}/rejects",
    )
    assert {name: rows(report.drop("row_no")) for name, report in reports.items()} == {
        "trend_month_of_year": [
            (None, "", 1),
            (1, "science", 4),
            (2, "missions", 2),
            (2, "science", 1),
        ],
        "trend_calendar_month": [
            (None, "", 1),
            (datetime(2024, 1, 1), "science", 2),
            (datetime(2025, 1, 1), "science", 2),
            (datetime(2025, 2, 1), "missions", 2),
            (datetime(2025, 2, 1), "science", 1),
        ],
        "active_sources": [("Alpha", 5), ("Beta", 2), (None, 1)],
        "influential_sources": [("Alpha", 2, 5), ("Beta", 3, 2)],
    }
    assert rows(spark.sql("SELECT count(*) FROM curated_articles")) == [(8,)]
    assert rows(spark.read.parquet(f"{tmp_path}/rejects").select("file_name")) == [
        ("stray.json",)
    ]


def test_refresh_is_idempotent_and_preserves_outputs_on_empty_feed(
    spark, dictionaries, tmp_path
):
    pipeline = RefreshPipeline(spark, str(tmp_path), unique_name("news"), dictionaries)
    empty_feed_df = small_feed.responses(spark, [make_response(1, [])])
    for expected in (
        [(name, 0, 0) for name, _, _ in EXPECTED_INVENTORY],
        EXPECTED_INVENTORY,
    ):
        with pytest.raises(EmptyFeedError):
            pipeline.from_responses(empty_feed_df)
        assert rows(pipeline.inventory()) == expected
        pipeline.from_responses(small_feed.responses(spark))
    assert rows(pipeline.inventory()) == EXPECTED_INVENTORY


def test_resuming_after_each_stage_builds_the_same_queryable_warehouse(
    spark, dictionaries, tmp_path
):
    fetch_calls = []

    def fetch(folder):
        fetch_calls.append(folder)
        if len(fetch_calls) == 1:
            raise OSError("made-up outage")
        small_feed.responses(spark).write.parquet(folder)

    for stage in ["fetch", "landing", "history", "dimensions", "fact_news", "reports"]:
        pipeline = RefreshPipeline(
            spark, str(tmp_path), unique_name("news"), dictionaries
        )
        assert pipeline.from_feed(fetch, "monday", stop_after=stage) == [stage]
    assert len(fetch_calls) == 2 and rows(pipeline.inventory()) == EXPECTED_INVENTORY

    warehouse = Warehouse(spark, str(tmp_path))
    assert as_multiset(warehouse.sql(STANDARD_STATEMENTS["sources"])) == as_multiset(
        [(None, 2, "Alpha", 5), (None, 3, "Beta", 2)]
    )
    assert rows(
        warehouse.sql(STANDARD_STATEMENTS["trend"] + " ORDER BY 1, 4 DESC")
    ) == [
        (None, 1, "", 1),
        (datetime(2024, 1, 1), 3, "science", 2),
        (datetime(2025, 1, 1), 3, "science", 2),
        (datetime(2025, 2, 1), 2, "missions", 2),
        (datetime(2025, 2, 1), 3, "science", 1),
    ]


def test_extraction_is_retried_once(spark, tmp_path):
    pages_by_run = [
        [[429, 429, 200], [500, 200, 500]],
        [[500, 200], [404, 200]],
        [[200], [429]],
    ]
    attempts = [
        (run, page, code)
        for run, pages in enumerate(pages_by_run)
        for page, status_codes in enumerate(pages)
        for code in status_codes
    ]
    responses = [
        make_response(n, [], code, page_offset=page, run_id=run)
        for n, (run, page, code) in enumerate(attempts)
    ]
    assert set(
        rows(
            filter_completed_runs(
                small_feed.responses(spark, responses), str(tmp_path)
            ).select("run_id")
        )
    ) == {(0,)}
    assert sorted(rows(spark.read.parquet(str(tmp_path)))) == [
        (1, "articles", 2, False),
        (2, "articles", 0, True),
    ]


def test_resumed_refresh_skips_completed_stages(spark, dictionaries, tmp_path):
    pipeline = RefreshPipeline(spark, str(tmp_path), unique_name("news"), dictionaries)
    articles_df = deduplicate_articles(small_feed.items(spark))
    assert pipeline.from_articles(articles_df, "run", stop_after="dim_author") == [
        "landing",
        "history",
        "dim_author",
    ]
    completed_files = data_files(tmp_path)
    pipeline.star.insert(
        "dim_site", frame(spark, "site_id int, news_site string", [(1, "half-written")])
    )
    assert pipeline.from_articles(articles_df, "run") == [
        "dim_site",
        "dim_category",
        "fact_news",
    ]
    assert completed_files.items() <= data_files(tmp_path).items()
    assert rows(pipeline.inventory())[:6] == EXPECTED_INVENTORY[:6]


def test_failed_stage_is_retried_once(spark, tmp_path):
    attempts = []

    def run_flaky_stage():
        attempts.append(None)
        if len(attempts) < 4:
            raise OSError("made-up outage")

    with pytest.raises(OSError):
        run_stages(
            spark, {"first": run_flaky_stage, "second": pytest.fail}, str(tmp_path)
        )
    assert len(attempts) == 2
    assert run_stages(spark, {"first": run_flaky_stage}, str(tmp_path)) == ["first"]
    assert (
        run_stages(spark, {"first": run_flaky_stage}, str(tmp_path)) == []
        and len(attempts) == 4
    )
