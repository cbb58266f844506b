"""Reference implementations of the queries in plain DuckDB SQL.

Each package has one ``sql/<name>.sql`` per result. The files favour readability over
scalability, and the tests compare the Spark jobs against them. A ``-- uses: a, b`` line declares
dependencies, letting a statement select from the results of ``a.sql`` and ``b.sql``.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name`` itself."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


def build_sql(name: str) -> str:
    """Build a self-contained SQL statement for ``name`` that reads from views named after the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def get_query_sql(query: Callable) -> str | None:
    """Return the reference SQL for a predefined query, or None if it cannot be expressed in SQL."""
    return build_sql(query.__name__) if query.__name__ in _load_statements() else None
