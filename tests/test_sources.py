"""Tests for reading recorded and remote feeds."""

import json
import urllib.error
from io import BytesIO
from urllib.parse import parse_qs, urlparse

import pytest

from newsloom.sources.feed import FeedPages, read_slice
from newsloom.sources.landing import check_lines, infer_fields, read_records
from newsloom.sources.profile import profile_schema
from newsloom.sources.remote import FeedError, RemoteFeed, http_get
from tests import small_feed
from tests.helpers import as_multiset, frame, rows
from tests.small_feed import make_response


def collect_positions(items_df):
    return sorted(rows(items_df.select("feed_pos", "id")))


def test_consecutive_slices_are_contiguous_across_pages(spark):
    responses_df = small_feed.responses(spark)
    all_positions = collect_positions(FeedPages.read(responses_df, "articles").items())
    assert [id for _, id in all_positions] == [item["id"] for item in small_feed.ITEMS]
    first, second = (
        collect_positions(read_slice(responses_df, "articles", offset=offset, limit=4))
        for offset in (1, 5)
    )
    assert first + second == all_positions[1:9]


def test_empty_feed_has_same_schema(spark):
    responses_df = small_feed.responses(spark)
    empty_df = FeedPages.read(responses_df, "blogs").items()
    assert (
        empty_df.isEmpty()
        and empty_df.schema == FeedPages.read(responses_df).items().schema
    )


def test_pages_without_usable_response_are_reported(spark, tmp_path):
    responses = [
        make_response(1, status_code=429),
        make_response(2, []),
        make_response(3, page_offset=4, body='{"results":[{"id":1}'),
        make_response(4, page_offset=8, status_code=500),
        make_response(5, page_offset=8, status_code=429),
        make_response(6, [{"id": 1}], page_offset=12, status_code=404),
    ]
    assert (
        FeedPages.read(small_feed.responses(spark, responses)).report_lost_pages(
            str(tmp_path)
        )
        == 3
    )
    lost_pages_df = spark.read.parquet(str(tmp_path)).select(
        "page_offset", "outcome", "wait_seconds"
    )
    assert sorted(rows(lost_pages_df)) == [
        (4, "unreadable", 0),
        (8, "rate_limited", 60),
        (12, "failed", 0),
    ]


def test_extra_fields_are_read_with_inferred_schema(spark, tmp_path):
    # Synthetic lines; the last one is deliberately truncated.
    (tmp_path / "items.json").write_text(
        '{"id":1,"featured":true}\n{"id":2,"featured":0,"it\'s":[3]}\n{"id":'
    )
    landed_df = read_records(spark, str(tmp_path), infer_fields(spark, str(tmp_path)))
    assert rows(landed_df.select("id", "featured", "it's")) == [
        (1, "true", None),
        (2, "0", [3]),
    ]


def test_schema_profile_traverses_nested_fields_and_decodes_keys(spark):
    # Synthetic lines, two of them deliberately malformed.
    lines = ['{"\\u00e9":[[1,2.5],{"":null}]}', '{"é":true}', '{"x":NaN}', "[1]"]
    assert as_multiset(
        profile_schema(frame(spark, "line string", [(line,) for line in lines]))
    ) == as_multiset(
        [
            ("é", "array", 1, 1, 0.5),
            ("é", "boolean", 1, 1, 0.5),
            ("é[]", "array", 1, 1, 0.5),
            ("é[]", "object", 1, 1, 0.5),
            ("é[][]", "number", 2, 1, 0.5),
            ("é[].", "null", 1, 1, 0.5),
        ]
    )


def test_schema_profile_handles_deep_nesting_and_skips_malformed_lines(spark):
    # Synthetic lines; all but the first two are deliberately malformed.
    valid = [
        '{"a":' + "[" * 12_000 + "]" * 12_000 + "}",
        ' {"k:12,\\"" : -1.5e3 , "s":"x\\":\\n"}\r',
    ]
    malformed = [
        '{"a":01}',
        '{"a":1,}',
        '{"a":[1,]}',
        '{"a":"\\x"}',
        '{"a":"\t"}',
        '{"a":1}{}',
        '{"a"}',
        '{"a":[}}',
        "{1}",
        '{"a":1',
    ]
    profile_df = profile_schema(
        frame(
            spark, "line string", [(line,) for line in [*valid, *malformed, "", None]]
        )
    )
    assert profile_df.filter("json_type = 'array' AND share = 0.5").count() == 12_000
    assert as_multiset(profile_df.filter("json_type != 'array'")) == as_multiset(
        [('k:12,"', "number", 1, 1, 0.5), ("s", "string", 1, 1, 0.5)]
    )


def make_fake_feed(n_items, most_per_page=4, page_size=4):
    """Return a fake feed that rate-limits the first request for each URL."""
    requested_urls = set()

    def transport(url):
        if url not in requested_urls:
            requested_urls.add(url)
            return 429, ""
        offset, limit = (
            int(parse_qs(urlparse(url).query)[name][0]) for name in ("offset", "limit")
        )
        item_ids = range(n_items)[offset:][: min(limit, most_per_page)]
        return 200, json.dumps(
            {"count": n_items, "results": [{"id": id} for id in item_ids]}
        )

    return RemoteFeed(
        "https://feed.example/v1/",
        page_size,
        connections=2,
        wait_seconds=0,
        transport=transport,
    )


@pytest.mark.parametrize(
    ("n_items", "options", "ids"),
    [(10, {}, range(10)), (10, {"offset": 1, "limit": 6}, range(1, 7)), (0, {}, [])],
)
def test_remote_feed_paginates(spark, tmp_path, n_items, options, ids):
    responses_df = make_fake_feed(n_items).extract(
        spark, "blogs", str(tmp_path), **options
    )
    feed = FeedPages.read(responses_df, "blogs")
    assert collect_positions(feed.items()) == [(id, id) for id in ids]
    assert feed.outcomes().filter("n_rate_limited != 1").isEmpty()
    assert responses_df.select("response_id").distinct().count() == responses_df.count()


def test_extract_fetches_remainder_of_partial_pages(spark, tmp_path):
    responses_df = make_fake_feed(2_553, most_per_page=100, page_size=500).extract(
        spark, "articles", str(tmp_path)
    )
    assert collect_positions(FeedPages.read(responses_df).items()) == [
        (id, id) for id in range(2_553)
    ]
    assert responses_df.select("response_id").distinct().count() == responses_df.count()


def test_extract_logs_when_feed_ends_early(spark, tmp_path, caplog):
    make_fake_feed(5).extract(spark, "blogs", str(tmp_path), limit=9)
    assert "Received 5 of 9 expected blogs" in caplog.text


@pytest.mark.parametrize(
    "body", ['{"results": [{"id": 1}]}', '{"count": null}', "<html>", "[]"]
)
def test_extract_raises_when_count_is_missing(spark, tmp_path, body):
    with pytest.raises(FeedError, match="no usable 'count'"):
        RemoteFeed("https://feed.example", transport=lambda url: (200, body)).extract(
            spark, "blogs", str(tmp_path)
        )


@pytest.mark.parametrize(
    "tail",
    [",{}]}", ",null]} junk", ',{}],"other":[1', '],"pair":[{"id":7,"results":[{}]}'],
)
def test_line_or_body_with_trailing_text_is_malformed(spark, tail):
    # Deliberately corrupted for the test.
    text = '{"id":7,"results":[{"id":7}]}' + tail
    assert rows(
        check_lines(frame(spark, "line string", [(text,)])).select("id", "status")
    ) == [(None, "malformed")]
    assert (
        FeedPages.read(small_feed.responses(spark, [make_response(1, body=text)]))
        .items()
        .isEmpty()
    )


def test_rate_limit_retries_wait_60_seconds_and_stop_at_max_attempts(monkeypatch):
    sleep_calls = []
    monkeypatch.setattr("newsloom.sources.remote.sleep", sleep_calls.append)
    with pytest.raises(FeedError, match="still rate-limited"):
        RemoteFeed(
            "https://feed.example", max_attempts=3, transport=lambda url: (429, "")
        ).count("articles")
    assert sleep_calls == [60, 60]


def test_extract_raises_on_non_rate_limit_errors(spark, tmp_path):
    unavailable_feed = RemoteFeed(
        "https://feed.example", transport=lambda url: (503, "")
    )
    with pytest.raises(Exception, match="answered with status 503"):
        unavailable_feed.extract(spark, "articles", str(tmp_path), limit=1)


def test_http_get_returns_status_on_http_error(monkeypatch):
    def raise_http_error(request, timeout):
        raise urllib.error.HTTPError(
            request.full_url, 429, "", {}, BytesIO(b"slow down")
        )

    monkeypatch.setattr("urllib.request.urlopen", raise_http_error)
    assert http_get("https://feed.example/articles") == (429, "slow down")
