"""End-to-end CLI tests, from stored API responses to reports."""

import json
import shlex
from functools import partial

import pytest

from newsloom.cli import main
from newsloom.sources.remote import RemoteFeed
from newsloom.workspace import unique_name
from tests import small_feed


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr("newsloom.cli.build_session", lambda: spark)

    def run_command(command_line):
        main(shlex.split(command_line))
        return capsys.readouterr().out

    return run_command


def test_extract_runs_are_stored_separately_and_ingested_together(
    run, monkeypatch, tmp_path
):
    class FakeFeed(RemoteFeed):
        def request(self, kind, offset, limit):
            return [
                (
                    0,
                    200,
                    json.dumps(
                        {
                            "count": 5,
                            "results": [{"id": id} for id in range(5)[offset:][:limit]],
                        }
                    ),
                )
            ]

    monkeypatch.setattr("newsloom.cli.RemoteFeed", FakeFeed)
    extract_command = f"extract --url https://feed.example --responses {tmp_path}/responses --kinds blogs --page-size 2"
    assert run(f"{extract_command} --run-id 1 --limit 2").startswith("1 responses")
    assert run(f"{extract_command} --run-id 2 --offset 1").startswith("2 responses")
    path_args = f"--responses {tmp_path}/responses --landing {tmp_path}/landing --lost-pages {tmp_path}/lost"
    assert "{'blog': 5}" in run(f"ingest {path_args} --kinds blogs")


def test_ingests_responses_and_builds_reports(spark, run, tmp_path):
    _, gazetteer_df, tags_df = small_feed.tables(spark)
    for name, df in {
        "responses": small_feed.responses(spark),
        "gazetteer": gazetteer_df,
        "tags": tags_df,
    }.items():
        df.write.parquet(f"{tmp_path}/{name}")
    landing_path = f"{tmp_path}/landing"
    dictionary_args = f"--gazetteer {tmp_path}/gazetteer --word-tags {tmp_path}/tags"

    output = run(
        f"ingest --responses {tmp_path}/responses --landing {landing_path} --lost-pages {tmp_path}/lost"
    )
    assert "{'article': 9}" in output
    output = run(
        f"analyse --landing {landing_path} --history {tmp_path}/history --database {unique_name('news')} {dictionary_args}"
    )
    assert "influential_sources" in output and "missions" in output
    run(
        f"stream curate-history --input {landing_path} --output {tmp_path}/stream {dictionary_args}"
    )
    assert [
        spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in ("history", "stream/history")
    ] == [8, 8]
    assert run(f"compact --output {tmp_path}/stream").startswith("0 years")


def test_refresh_from_url_builds_warehouse_for_erase_and_sql(
    spark, run, monkeypatch, tmp_path
):
    items = [
        {"id": id, "news_site": "Alpha", "authors": [{"name": name}]}
        for id, name in enumerate(["Ana", "Ben"])
    ]
    fake_feed = partial(
        RemoteFeed,
        transport=lambda url: (200, json.dumps({"count": 2, "results": items})),
    )
    fake_feed.page_size, fake_feed.connections = 10, 1
    monkeypatch.setattr("newsloom.cli.RemoteFeed", fake_feed)
    for name, df in zip(["gazetteer", "tags"], small_feed.tables(spark)[1:]):
        df.write.parquet(f"{tmp_path}/{name}")
    dictionary_args = f"--gazetteer {tmp_path}/gazetteer --word-tags {tmp_path}/tags"
    database_arg = f"--database {unique_name('news')}"
    assert "influential_sources" in run(
        f"refresh --url https://feed.example --output {tmp_path}/news {database_arg} {dictionary_args}"
    )
    run(f"erase --warehouse {tmp_path}/news {database_arg} ana")
    statement = (
        "SELECT * FROM curated_articles FULL JOIN dim_author USING (author_name)"
    )
    output = run(f"sql --warehouse {tmp_path}/news '{statement}'")
    assert "Ben" in output and "Ana" not in output


def test_query_prints_or_writes_results(spark, run, data_root, tmp_path):
    assert "author_name" in run(f"query explode_authors --tables {data_root}/sf0.001")
    run(f"query explode_authors --tables {data_root}/sf0.001 --output {tmp_path}")
    assert not spark.read.parquet(str(tmp_path)).isEmpty()


def test_rejects_gazetteer_without_word_tags(run, tmp_path):
    with pytest.raises(SystemExit, match="--word-tags"):
        run(
            f"refresh --responses {tmp_path} --output {tmp_path} --database news --gazetteer {tmp_path}"
        )
