"""Tests for the text, timestamp and JSON functions, using synthetic and deliberately malformed input."""

import json
import unicodedata
from datetime import datetime
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from newsloom.functions.expressions import constant
from newsloom.functions.json_text import overlay_fields, parse_object
from newsloom.functions.text import fill_blank, lower_tokens, name_key, tokens
from newsloom.functions.times import month_label, month_start, parse_time
from tests.helpers import frame, rows


def evaluate(spark, expression, texts):
    return [
        value
        for (value,) in rows(
            frame(spark, "text string", [(text,) for text in texts]).select(expression)
        )
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.text("aZ9é²新_-.' \t\n\x0b  \u0301\U0001f680"), min_size=20))
def test_tokenizer_splits_alphanumeric_runs_and_single_symbols(spark, texts):
    def reference_tokenize(text):
        runs = groupby(text, lambda char: unicodedata.category(char)[0] in "LN")
        raw_tokens = [
            token
            for is_word, run in runs
            for token in (["".join(run)] if is_word else run)
        ]
        return [token for token in raw_tokens if token not in " \t\n\x0b"]

    assert evaluate(spark, tokens("text"), texts) == list(
        map(reference_tokenize, texts)
    )


def test_tokens_are_lowercased_individually(spark):
    assert evaluate(spark, lower_tokens("text"), ["ΟΔΟΣ'Α İz", " ", None]) == [
        ["οδος", "'", "α", "i\u0307z"],
        [],
        None,
    ]


def test_fills_blank_strings_and_normalizes_name_keys(spark):
    assert evaluate(spark, fill_blank("text"), [None, "", " ", "a"]) == [
        "None",
        "None",
        " ",
        "a",
    ]
    assert evaluate(spark, name_key("text"), [" Zoë\t\n ODE ", "a b"]) == [
        "zoë ode",
        "a b",
    ]


def test_constant_preserves_special_characters_and_variable_references(spark):
    value = ["it's", "back\\slash", "${spark.app.name}", "\U0001f680\n"]
    assert evaluate(spark, constant(value, "array<string>"), [""]) == [value]


def test_valid_timestamps_are_parsed_to_utc(spark):
    expected = {
        "2024-02-29": datetime(2024, 2, 29),
        " 2024-09-29 02:30:00 ": datetime(2024, 9, 29, 2, 30),
        "2025-01-31T23:30:00-05:00": datetime(2025, 2, 1, 4, 30),
        "2025-01-01T00:00:00.1234569+18:00": datetime(2024, 12, 31, 6, 0, 0, 123456),
        "1582-10-10T00:00:00Z": datetime(1582, 10, 10),
    }
    assert evaluate(spark, parse_time("text"), expected) == list(expected.values())


def test_invalid_timestamps_are_null_unless_strict(spark):
    day = "2025-01-01"
    invalid = [
        "",
        "now",
        "2025",
        "2025-1-1",
        "2025-02-30",
        "0000-01-01",
        f"{day}T",
        f"{day}\n",
        f"{day}T23:59:60",
    ]
    invalid += [
        f"{day}T10:00:00{zone}"
        for zone in (".", "+01", "+18:01", "+01:60", " UTC", "z")
    ]
    assert set(evaluate(spark, parse_time("text"), [None, *invalid])) == {None}
    assert evaluate(spark, parse_time("text", strict=True), [None, day]) == [
        None,
        datetime(2025, 1, 1),
    ]
    with pytest.raises(Exception, match="Invalid time: now"):
        evaluate(spark, parse_time("text", strict=True), ["now"])


def test_month_functions_use_utc_for_pre_epoch_timestamps(spark):
    timestamps_df = frame(
        spark,
        "moment timestamp",
        [(datetime(1969, 12, 31, 23, 59, 59, 500),), (datetime(999, 1, 31, 23),)],
    )
    assert rows(
        timestamps_df.select(
            month_start("moment").alias("start"), month_label("moment")
        )
    ) == [
        (datetime(1969, 12, 1), "1969-12"),
        (datetime(999, 1, 1), "0999-01"),
    ]


def test_parse_object_accepts_only_a_single_valid_json_object(spark):
    valid = [' {"x":[{}],"id":1}\r', "{}"]
    assert evaluate(spark, parse_object("text", "id bigint"), valid) == [
        {"id": 1},
        {"id": None},
    ]
    malformed = [
        None,
        "",
        "null",
        "1",
        '""',
        "[]",
        "[{}]",
        "{",
        "{}{}",
        "{},{}",
        "{} x",
        "{}]}",
        '{"id":"1"}',
    ]
    malformed += [
        "{'id':1}",
        '{"id":1,}',
        '{"x":NaN}',
        '{"x":01}',
        '{"x":tru,"id":1}',
        '{"x":"\\q"}',
        '{"x":"\t"}',
    ]
    assert evaluate(spark, parse_object("text", "id bigint"), malformed) == [
        None
    ] * len(malformed)


def test_overlay_writes_nulls_and_preserves_extra_fields(spark):
    extra_fields = {
        "image": {"ratio": 1.5, "tags": [None, "é"]},
        "featured": None,
        "Id": 2,
    }
    source_df = frame(
        spark,
        "text string, id bigint",
        [("{}", None), (json.dumps({"id": 1, **extra_fields}), 7)],
    )
    lines = rows(
        source_df.withColumn("type", lit("blog")).select(
            overlay_fields("text", ["id", "type"])
        )
    )
    expected = [{"id": None, "type": "blog"}, {"id": 7, "type": "blog", **extra_fields}]
    assert [json.loads(line) for (line,) in lines] == expected
