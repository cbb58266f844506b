"""Infer the nested schema of landed records without sampling."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace

from newsloom.workspace import checkpoint

_STRING_BODY_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_KEY_PATTERN = rf'"{_STRING_BODY_PATTERN}"[ \t\r\n]*+:'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_SHAPE_TOKEN = re.compile(rf'{_KEY_PATTERN}|""|true|false|null|[^ \t\r\n]')
_JSON_TYPE_BY_TOKEN = {
    "null": "null",
    "true": "boolean",
    "false": "boolean",
    "0": "number",
    '""': "string",
    "[": "array",
    "{": "object",
}
_CLOSING_BRACKETS = {"{": "}", "[": "]"}


def _to_json_shape(line_col: str) -> Column:
    """Replace string values with "" and numbers with 0. The result is valid JSON if and only if the input is."""
    masked = regexp_replace(
        line_col, rf'({_KEY_PATTERN})|("){_STRING_BODY_PATTERN}"', "$1$2$2"
    )
    return regexp_replace(
        masked,
        rf'\G((?:"{_STRING_BODY_PATTERN}"|[^"\d-]++)*+){_NUMBER_PATTERN}',
        "$1 0 ",
    )


def _extract_typed_paths(shape: str) -> list[tuple[str | None, str]]:
    """Return each value's path (None for the root) and type, or [] if ``shape`` is not a single JSON object.

    Uses an explicit stack because the standard decoder is recursive and fails on deeply nested input.
    """
    tokens = iter(_SHAPE_TOKEN.findall(shape))
    typed_paths = []
    stack = []
    path = None
    token = next(tokens, "")
    while token in _JSON_TYPE_BY_TOKEN and (typed_paths or token == "{"):
        typed_paths.append((path, _JSON_TYPE_BY_TOKEN[token]))
        closing_bracket = _CLOSING_BRACKETS.get(token)
        token = next(tokens, "")
        if closing_bracket:
            stack.append((closing_bracket, path))
        if not closing_bracket or token == closing_bracket:
            while stack and token == stack[-1][0]:
                _, token = stack.pop(), next(tokens, "")
            if not stack or token != ",":
                return [] if stack or token else typed_paths
            token = next(tokens, "")
        closing_bracket, parent = stack[-1]
        if closing_bracket == "]":
            path = f"{parent}[]"
        elif token.startswith('"') and token.endswith(":"):
            key = json.loads(token[:-1])
            token = next(tokens, "")
            path = key if parent is None else f"{parent}.{key}"
        else:
            break
    return []


def _count_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        value_counts, line_counts = Counter(), Counter()
        for shape, n_lines in batch.itertuples(index=False):
            for typed_path, n_values in Counter(_extract_typed_paths(shape)).items():
                value_counts[typed_path] += n_values * n_lines
                line_counts[typed_path] += n_lines
        if value_counts:
            yield pd.DataFrame(
                [(*key, n, line_counts[key]) for key, n in value_counts.items()]
            )


def profile_schema(lines: DataFrame) -> DataFrame:
    """Return the value count, line count and share of records for each field path and JSON type.

    Lines are first aggregated by shape in the JVM, so only distinct shapes are traversed in
    Python. There is no limit on nesting depth.
    """
    shapes = (
        lines.where(col("line").contains("{"))
        .groupBy(_to_json_shape("line").alias("shape"))
        .count()
    )
    partial = shapes.mapInPandas(
        _count_paths, "path string, json_type string, values long, lines long"
    )
    counts = checkpoint(
        partial.groupBy("path", "json_type").agg(
            F.sum("values").alias("n_values"), F.sum("lines").alias("n_lines")
        )
    )
    root_counts = counts.where(col("path").isNull()).first()
    n_records = root_counts.n_lines if root_counts else 1
    return counts.where(col("path").isNotNull()).withColumn(
        "share", col("n_lines") / n_records
    )
