"""Strict JSON parsing, and serialization that preserves fields outside the schema."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, from_json, get, transform, when

from newsloom.functions.expressions import quoted

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# Randomly generated at job startup so that no input can contain this key. It never appears in the output.
_SENTINEL = f"seal{secrets.token_hex(12)}"


def parse_object(json_col: str, fields_ddl: str) -> Column:
    """Parse the fields in ``fields_ddl`` from a string that is exactly one well-formed JSON object.

    Return null for any other input, or if a declared field has the wrong type. ``from_json`` alone
    ignores trailing content, so the input is parsed as the first element of a two-element array.
    The array and its second element use a secret sentinel key, so the input can neither forge that
    element nor insert anything before it.
    """
    wrapped = expr(
        f"""'{{"{_SENTINEL}":[' || {json_col} || ',{{"{_SENTINEL}":true}}]}}'"""
    )
    parsed = from_json(
        wrapped,
        f"{_SENTINEL} array<struct<{fields_ddl}, {_SENTINEL} boolean>>, error string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(result: Column) -> Column:
        is_valid = result["error"].isNull() & get(result[_SENTINEL], 1)[_SENTINEL]
        return when(is_valid, get(result[_SENTINEL], 0).dropFields(_SENTINEL))

    return transform(array(parsed), unwrap_if_valid)[0]


def overlay_fields(json_col: str, columns: Sequence[str]) -> Column:
    """Serialize ``columns``, including nulls, and then the remaining fields of ``json_col`` as one JSON line."""
    declared_json_sql = (
        f"to_json(struct({', '.join(columns)}), map('ignoreNullFields', 'false'))"
    )
    is_extra_sql = f"(key, value) -> key NOT IN ({', '.join(map(quoted, columns))})"
    extra_json_sql = f"to_json(map_filter(from_json({json_col}, 'map<string, variant>'), {is_extra_sql}))"
    merge_lambda_sql = (
        "(a, b) -> if(length(b) > 2, left(a, length(a) - 1) || ',' || substr(b, 2), a)"
    )
    return expr(
        f"zip_with(array({declared_json_sql}), array({extra_json_sql}), {merge_lambda_sql})[0]"
    )
