"""Helpers for building literals of any size and evaluating an expensive expression only once per row."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr
from pyspark.sql.types import StructType

# Escape dollar signs so that the parser does not apply variable substitution to ${...}.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return f"'{text.translate(_ESCAPES)}'"


def constant_sql(value: Any, schema: str) -> str:
    """Build SQL for a nested value, which the optimizer constant-folds into a single literal."""
    return f"from_json({quoted(json.dumps(value))}, {quoted(schema)})"


def constant(value: Any, schema: str) -> Column:
    """Return a nested value as a literal column."""
    return expr(constant_sql(value, schema))


def cast_exprs(schema: StructType) -> list[str]:
    """Build SQL expressions that select columns by name, in the order and with the types of ``schema``."""
    return [
        f"cast(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]


def pushdown_barrier(column: Column) -> Column:
    """Wrap ``column`` in a select expression so that downstream filters reuse it instead of recomputing it.

    Predicate pushdown inlines a projected expression into every pushed filter. The optimizer cannot
    do this with the output of a generator.
    """
    return explode(array(column))
