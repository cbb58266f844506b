"""Column expressions for tokenization and word lists."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from newsloom.functions.expressions import quoted

WORD_CHARACTER = r"[\p{L}\p{N}]"
WORD = f"{WORD_CHARACTER}+"
# In Java regexes \s matches only ASCII whitespace, so a non-breaking space is a token.
TOKEN = rf"{WORD}|\S"

LIST_SEPARATOR = ", "
EMPTY_LIST_TEXT = "None"


def _matches_sql(text: str, pattern: str) -> str:
    return f"regexp_extract_all({text}, {quoted(pattern)}, 0)"


def lower_matches_sql(text: str, pattern: str) -> str:
    """Build SQL that extracts and lowercases all matches of ``pattern``, which must not match spaces.

    Unlike ``transform``, this supports code generation. Joining with spaces stops adjacent matches
    from affecting each other's lowercase form, which matters for the Greek final sigma.
    """
    return f"array_remove(split(lower(array_join({_matches_sql(text, pattern)}, ' ')), ' '), '')"


def tokens(text: str) -> Column:
    """Tokenize ``text`` into alphanumeric runs and single other characters, skipping ASCII whitespace."""
    return expr(_matches_sql(text, TOKEN))


def lower_tokens(text: str) -> Column:
    """Return the lowercased tokens of ``text``."""
    return expr(lower_matches_sql(text, TOKEN))


def lower_words(text: str) -> Column:
    """Return the lowercased alphanumeric runs in ``text``."""
    return expr(lower_matches_sql(text, WORD))


def is_empty(text: str) -> Column:
    """Return true for null and ''. Whitespace does not count as empty."""
    return expr(f"coalesce({text}, '') = ''")


def fill_blank(text: str) -> Column:
    """Replace a null or empty string with 'None', the curated table's placeholder for an empty list."""
    return expr(f"if({text} != '', {text}, {quoted(EMPTY_LIST_TEXT)})")


def name_key(name: str) -> Column:
    """Normalize a name by lowercasing it and trimming and collapsing whitespace."""
    return expr(rf"lower(trim(regexp_replace({name}, r'\s+', ' ')))")


def is_one_of(name: str, candidates: Iterable[str]) -> Column:
    """Check whether a name is in ``candidates`` after normalizing case and whitespace. A null name gives null."""
    return name_key(name).isin(
        *(name_key(quoted(candidate)) for candidate in candidates)
    )
