"""Fetch a remote paginated feed on the executors, one request per page."""

from __future__ import annotations

import json
import logging
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from time import sleep, time_ns
from urllib.parse import urlencode

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, timestamp_micros

from newsloom.sources.feed import (
    RATE_LIMIT_WAIT_SECONDS,
    STATUS_OK,
    STATUS_RATE_LIMITED,
)
from newsloom.workspace import write_and_read

log = logging.getLogger(__name__)

Transport = Callable[[str], tuple[int, str]]

# Size of the response id range reserved for each run, so ids increase across runs.
_IDS_PER_RUN = 10**12


class FeedError(RuntimeError):
    """Raised when a request fails, rate-limit retries are exhausted, or the response is invalid."""


def _parse_field(body: str, name: str, kind: type) -> int | list:
    try:
        value = json.loads(body)[name]
    except (ValueError, KeyError, TypeError):
        value = None
    if type(value) is not kind:
        raise FeedError(f"The feed's answer has no usable {name!r}: {body[:200]!r}")
    return value


def http_get(url: str) -> tuple[int, str]:
    """Send a GET request and return the status code and body."""
    request = urllib.request.Request(url, headers={"Accept": "application/json"})
    try:
        with urllib.request.urlopen(request, timeout=120) as response:
            return response.status, response.read().decode()
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode(errors="replace")


@dataclass(frozen=True)
class RemoteFeed:
    """Client for an API that returns ``count`` and ``results`` from ``<base_url>/<kind>?limit=&offset=``.

    ``connections`` is the maximum number of concurrent requests. ``transport`` maps a URL to
    a status code and body; override it to add authentication or a proxy.
    """

    base_url: str
    page_size: int = 500
    connections: int = 8
    max_attempts: int = 10
    wait_seconds: float = RATE_LIMIT_WAIT_SECONDS
    transport: Transport = http_get

    def request(self, kind: str, offset: int, limit: int) -> list[tuple[int, int, str]]:
        """Request one page, retrying on rate limits, and return each response's timestamp, status and body."""
        url = f"{self.base_url.rstrip('/')}/{kind}?{urlencode({'limit': limit, 'offset': offset})}"
        responses = []
        for attempt in range(self.max_attempts):
            if attempt:
                sleep(self.wait_seconds)
            status, body = self.transport(url)
            responses.append((time_ns() // 1_000, status, body))
            if status == STATUS_OK:
                return responses
            if status != STATUS_RATE_LIMITED:
                raise FeedError(f"{url} answered with status {status}")
        raise FeedError(
            f"{url} was still rate-limited after {self.max_attempts} attempts"
        )

    def count(self, kind: str) -> int:
        """Return the item count reported by the feed. A feed that omits it cannot be read in full."""
        *_, (_, _, body) = self.request(kind, 0, 1)
        return _parse_field(body, "count", int)

    def read_range(
        self, kind: str, start: int, end: int
    ) -> Iterator[tuple[int, int, list[tuple[int, int, str]]]]:
        """Yield each page's offset, item count and responses from ``start`` until ``end`` or the end of the feed.

        The API may return fewer items than requested, so each request starts where the previous page ended.
        """
        while start < end:
            responses = self.request(kind, start, end - start)
            n_items = len(_parse_field(responses[-1][2], "results", list))
            yield start, n_items, responses
            start = start + n_items if n_items else end

    def extract(
        self,
        spark: SparkSession,
        kind: str,
        folder: str,
        run_id: int = 1,
        offset: int = 0,
        limit: int | None = None,
    ) -> DataFrame:
        """Fetch the whole feed, or ``limit`` items from ``offset``, and write the responses to ``folder``.

        A live feed can change while being read, so it is fetched once and the materialized copy is returned,
        in the schema ``FeedPages.read`` expects. Use sequential run ids starting at 1. Logs a warning if
        the feed returns fewer items than expected.
        """
        end = max(self.count(kind), offset) if limit is None else offset + limit

        def fetch_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for page_offset in (
                page_offset for batch in batches for page_offset in batch["id"].tolist()
            ):
                stop = min(page_offset + self.page_size, end)
                for start, n_items, responses in self.read_range(
                    kind, page_offset, stop
                ):
                    numbered = enumerate(
                        responses,
                        run_id * _IDS_PER_RUN + (start - offset) * self.max_attempts,
                    )
                    page = (run_id, kind, start, stop - start)
                    yield pd.DataFrame(
                        [
                            (response_id, *page, *response, n_items)
                            for response_id, response in numbered
                        ]
                    )

        schema = (
            "response_id bigint, run_id bigint, feed string, page_offset bigint, page_limit int, "
            "fetched_at bigint, status_code int, body string, n_items int"
        )
        observation = Observation()
        responses = (
            spark.range(offset, end, self.page_size, self.connections)
            .mapInPandas(fetch_pages, schema)
            .observe(
                observation,
                expr(f"sum(if(status_code = {STATUS_OK}, n_items, 0)) AS received"),
            )
            .withColumn("fetched_at", timestamp_micros("fetched_at"))
        )
        materialized = write_and_read(responses.drop("n_items"), folder)
        n_received = observation.get["received"] or 0
        level = logging.WARNING if n_received < end - offset else logging.INFO
        log.log(level, "Received %d of %d expected %s", n_received, end - offset, kind)
        return materialized
