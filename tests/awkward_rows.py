"""Synthetic edge-case rows appended to the sample tables for testing."""

import json
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from newsloom.schemas import TABLE_SCHEMAS

_FETCHED_AT = datetime(2024, 4, 6, 14, 30)

_TIMESTAMPS = [
    "2024-02-29T23:59:59.9999999Z",
    "2023-02-29",
    " 2024-12-31T23:30:00-05:00 ",
    "2024-01-01 00:30:00+18:00",
    "2024-01-01T00:30:00+18:01",
    "2024-01-01T24:00:00Z",
    "2024-01-01T10:00Z",
    "2024-01-01Z",
    "2024-01-01\n",
    "2024",
    "0000-01-01",
    "0999-06-01",
    "1969-12-31T23:59:59.5",
    "2024-04-07 02:30:00",
    "9998-12-31",
]
_SUMMARIES = [
    "Qux Bay Labs, Inc met Qux  Bay\nLabs near Qux Bay. Zed Qux Bay said so.",
    "flaw law outlawlaw LAW x-ray X - ray R&D C++ a+b sea ice extent sea ice",
    "It's 50% \\ ${spark.app.name} {braces} 'quoted' \"twice\"",
    "Zed\u00a0Qux and Zed Qux e\u0301 \U0001f680\U0001f680 snake_case Valve valve VALVE",
    " \t\r\n",
    "Qux",
    "Unknownia Farland met Unknownia Farland and Zed Qux",
    "Unknownia Farland likes Qux Bay Labs and Qux Rover",
]
_BYLINES = [
    [{"name": "Ann  Ode"}, {"name": "ann ode "}, {"name": "Ann  Ode"}],
    [None, {"name": None}, {"name": ""}, {"name": " "}],
    [{"name": "\U0001f680"}, {"name": "～"}],
    [{"name": f"Crowd {i}"} for i in range(150)],
    [],
    None,
    [{"name": "a|b"}],
]


def _articles():
    articles = [
        {
            "ingest_seq": 9 * 10**14 + i,
            "id": -1 - i % 40,
            "title": ["Same Headline", "same headline ", " ", None][i % 4],
            "summary": _SUMMARIES[i % len(_SUMMARIES)],
            "news_site": ["Edge", "edge", "", None, "Edge's ${x}"][i % 5],
            "published_at": _TIMESTAMPS[i % len(_TIMESTAMPS)],
            "updated_at": _TIMESTAMPS[i * 7 % len(_TIMESTAMPS)],
            "authors": _BYLINES[i % len(_BYLINES)],
            "fetched_at": _FETCHED_AT + timedelta(days=i * 97 % 900 - 300),
        }
        for i in range(70)
    ]
    return articles + articles[:3]


def _pages():
    item = {
        "id": 1,
        "summary": 'A comet\u2028and a "lab"',
        "type": "clash",
        "authors": [None, {}, {"name": "A"}],
    }
    responses = [
        ("articles", 0, 429, 0, "{}"),
        ("articles", 0, 200, 0, '{"count":9,"results":[{"id":7}]} trailing'),
        ("articles", 0, 200, 600, '{"count":9,"results":{"id":7}}'),
        (
            "articles",
            0,
            200,
            600,
            json.dumps({"results": [None, item, {}, {"id": None}, item]}),
        ),
        ("articles", 0, 200, 700, '{"count":1,"results":[{"id":8}]}'),
        ("articles", 3, 429, 800, None),
        ("articles", 3, 200, 1401, ' {"count":0,"results":[{"id":9,"authors":[]}]}\n'),
        ("blogs", 0, 200, 1500, '{"count":5,"results":[null]}'),
        ("blogs", 10, 200, 1500, '[{"results":[{"id":2}]}]'),
        (
            "podcasts",
            0,
            200,
            1500,
            json.dumps({"count": 0, "results": [item, {"id": 2}]}),
        ),
    ]
    return [
        {
            "response_id": i - 100,
            "run_id": -1,
            "feed": feed,
            "page_offset": offset,
            "page_limit": 1,
            "fetched_at": _FETCHED_AT + timedelta(seconds=seconds),
            "status_code": status,
            "body": body,
        }
        for i, (feed, offset, status, seconds, body) in enumerate(responses)
    ]


def _lines():
    record = '{"id":-5,"summary":"Qux Bay","published_at":"2024-01-01","authors":[{"name":"A"},null]}'
    lines = [
        '{"id":-5}',
        record,
        f"\t{record}\r",
        record + record,
        f"{record},{record}",
        f"{record} trailing",
        f"[{record}]",
        record.replace('"', "'"),
        '{"id":-6,\n"authors":[{}],"deep":[[{"a":{"b":[1.5,null,{}]}}]]}',
        '"text"',
        "\u00a0",
    ]
    return [
        {"line_id": i - 100, "file_name": "edge.json", "line": line}
        for i, line in enumerate(lines)
    ]


def _build_samples():
    def make_span(start_pos, n_tokens, label):
        return {"start_pos": start_pos, "n_tokens": n_tokens, "label": label}

    spans = [
        make_span(0, 2, "LOC"),
        make_span(0, 2, "LOC"),
        make_span(0, 1, "EVENT"),
        make_span(50, 2, "GPE"),
        make_span(None, 1, "GPE"),
        None,
    ]
    samples = [
        {
            "summary": "Qux Bay",
            "category": "deep sky",
            "tags": ["PROPN"],
            "spans": spans,
        },
        {"summary": " ", "category": "deep sky", "tags": [], "spans": []},
        {"summary": "\U0001f680", "tags": [None]},
        {"category": "only on an empty sample", "tags": [], "spans": spans[2:]},
    ]
    return [
        {"sample_id": -1 - i, "holdout": i < 4, **sample}
        for i, sample in enumerate(samples * 2)
    ]


def _build_edge_case_rows():
    entities = [
        ("Qux Bay", "LOC"),
        ("Qux  Bay", "LOC"),
        ("Qux Bay", "ORG"),
        ("Qux Bay Labs", "ORG"),
        ("Qux Bay Labs, Inc", "GPE"),
        ("Zed Qux", "PERSON"),
        ("Qux", "PERSON"),
        ("Qux Rover", "PRODUCT"),
        ("Unknownia Farland", None),
    ]
    topic_terms = [
        ("it's ${odd}", "+"),
        ("it's ${odd}", ""),
        ("tied for last", "flaw"),
        ("tied for last", " law"),
    ]
    return {
        "feed_articles": _articles(),
        "feed_pages": _pages(),
        "landing_lines": _lines(),
        "annotated_summaries": _build_samples(),
        "gazetteer": [{"term": term, "label": label} for term, label in entities * 2],
        "topic_lexicon": [
            {
                "priority": 20,
                "category": category,
                "term": term,
                "added_on": _FETCHED_AT.date(),
            }
            for category, term in topic_terms
        ],
        "stored_authors": [
            {"author_id": 3, "author_name": ""},
            {"author_id": None, "author_name": "a|b"},
        ],
        "stored_sites": [
            {"site_id": 2, "news_site": "Edge"},
            {"site_id": 2, "news_site": "edge"},
        ],
        "stored_facts": [{"author_id": 3, "site_id": 2, "category_id": 1}, {}],
    }


def copy_with_edge_cases(source_dir, target_dir):
    """Copy the tables from ``source_dir`` to ``target_dir``, appending the edge-case rows."""
    rows_by_table = _build_edge_case_rows()
    for name in TABLE_SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(rows_by_table.get(name, []), table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target_dir / f"{name}.parquet"
        )
