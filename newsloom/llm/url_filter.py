"""URL allowlist and blocklist filtering by longest match in a broadcast trie."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, struct, translate

from newsloom.llm.arrays import as_python, sizes_to_offsets, iter_chunks
from newsloom.llm.frames import (
    WorkerSingleton,
    annotate,
    apply_arrow_udf,
    filter_by_annotations,
)
from newsloom.workspace import write_and_read

VERDICTS = ("allow", "block")
# A trie uses about 30 times as much memory as its raw rules.
MAX_RULE_BYTES = 8 * 2**20

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_FIELDS = "host string, path string, rule string, verdict string"
_TO_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[tuple[str, str]],
    default: str = "allow",
    max_rule_bytes: int = MAX_RULE_BYTES,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the longest matching ``rule``, and its ``verdict``.

    A rule is a (verdict, pattern) pair, such as ``("block", "example.org/ads/")``. It matches its host
    and all subdomains by path prefix; a pattern without a host matches every host. Ties go to the
    rule with the longer host, and a pattern listed with both verdicts is blocked.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path runs
    from there to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. If no rule
    matches, ``rule`` is null and the verdict is ``default``. Duplicate rows are preserved.

    No shuffle is needed. Every worker holds the trie in memory, so rule lists larger than
    ``max_rule_bytes`` are applied in chunks, with one pass over the pages per chunk.
    """
    rules = [(verdict, pattern) for verdict, pattern in rules]
    if not {default, *(verdict for verdict, _ in rules)} <= set(VERDICTS):
        raise ValueError(f"A verdict is one of {VERDICTS}.")
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    initial_result = struct(
        translate(host, ascii_uppercase, ascii_lowercase), path, lit(None), lit(default)
    )
    annotated = annotate(pages, initial_result.cast(f"struct<{_FIELDS}>"))
    for chunk in iter_chunks(
        sizes_to_offsets([len(pattern.encode()) + 1 for _, pattern in rules]),
        max_rule_bytes,
    ):
        update = partial(
            _update_best_matches,
            WorkerSingleton(pages.sparkSession, RuleTrie, rules[chunk]),
        )
        best_match = apply_arrow_udf(
            update,
            "rule string, verdict string",
            *map(col, ("path", "host", "rule", "verdict")),
        )
        annotated = annotate(
            write_and_read(annotated) if chunk.start else annotated, best_match
        )
    return annotated


def filter_allowed_pages(
    pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = "allow"
) -> DataFrame:
    """Return the rows that ``apply_url_rules`` allows."""
    return filter_by_annotations(
        pages,
        ["url"],
        lambda df: apply_url_rules(df, rules, default),
        col("verdict") == "allow",
    )


def _update_best_matches(trie: WorkerSingleton, *columns: pa.Array) -> list[tuple]:
    """Return the rule and verdict columns, updated wherever the trie has a higher-precedence match."""
    paths, hosts, *current = map(as_python, columns)
    matches = map(trie.get().longest, hosts, paths)
    return list(
        zip(
            *(
                max(old, new, key=_precedence) if new else old
                for old, new in zip(zip(*current), matches)
            )
        )
    )


def _precedence(rule: tuple[str | None, str]) -> tuple:
    pattern, verdict = rule
    return (
        ()
        if pattern is None
        else (len(pattern), len(pattern.partition("/")[0]), verdict == "block")
    )


class RuleTrie:
    """A trie of URL rules, keyed by host labels from right to left and then by path segments.

    Nodes are integer ids, and one dictionary holds all edges. Path edges end in ``/``, which cannot
    occur in a host label. The suffix after a rule's last ``/`` only has to match the start of a
    segment, so it is stored at the preceding node and indexed by length.
    """

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self._edges: dict[tuple[int, str], int] = {}
        self._rules: dict[tuple[int, str], tuple[str, str]] = {}
        self._ending_lengths: dict[int, tuple[int, ...]] = {}
        for verdict, pattern in sorted(rules, key=lambda rule: rule[0] == "block"):
            host, slash, rest = pattern.partition("/")
            host = host.translate(_TO_LOWER_CASE)
            path = slash + rest
            *segments, suffix = path.split("/")
            node = 0
            for edge_label in [
                *(reversed(host.split(".")) if host else []),
                *(segment + "/" for segment in segments),
            ]:
                node = self._edges.setdefault((node, edge_label), len(self._edges) + 1)
            self._rules[node, suffix] = (host + path, verdict)
            self._ending_lengths[node] = tuple(
                {*self._ending_lengths.get(node, ()), len(suffix)}
            )

    def longest(self, host: str, path: str) -> tuple[str, str] | None:
        """Return the pattern and verdict of the longest matching rule, or None if no rule matches."""
        matches = (
            rule
            for node in self._host_nodes(host)
            for rule in self._fitting(node, path)
        )
        return max(matches, key=_precedence, default=None)

    def _host_nodes(self, host: str) -> Iterator[int]:
        yield (node := 0)
        for label in reversed(host.split(".")):
            if (node := self._edges.get((node, label))) is None:
                return
            yield node

    def _fitting(self, node: int, path: str) -> Iterator[tuple[str, str]]:
        for segment in path.split("/"):
            for length in self._ending_lengths.get(node, ()):
                if rule := self._rules.get((node, segment[:length])):
                    yield rule
            if (node := self._edges.get((node, segment + "/"))) is None:
                return
