r"""Regular expression helpers for scraped text.

Throughout the library, ``\s`` matches any Unicode whitespace (including the no-break space), ``\d``
matches 0-9, and the dot matches any character except a line feed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace

from tablewash.functions.basics import any_true

_JAVA_CLASSES = {r"\s": r"\p{IsWhite_Space}", r"\S": r"\P{IsWhite_Space}"}


def java_pattern(pattern: str, ignore_case: bool = False) -> str:
    """Translate the pattern into a Java regex for Spark with the semantics described above."""
    body = re.sub(
        r"\\.", lambda escape: _JAVA_CLASSES.get(escape[0], escape[0]), pattern
    )
    return ("(?di)" if ignore_case else "(?d)") + body


def matches(text: Column, pattern: str, ignore_case: bool = False) -> Column:
    """Return whether the pattern matches anywhere in the text."""
    return text.rlike(java_pattern(pattern, ignore_case))


def matches_none(text: Column, patterns: Iterable[str]) -> Column:
    """Return whether the text is non-null and matches none of the patterns, ignoring case."""
    matched = any_true(matches(text, pattern, ignore_case=True) for pattern in patterns)
    return text.isNotNull() & ~matched


def extract_first_match(
    text: Column, pattern: str, group: int = 0, ignore_case: bool = False
) -> Column:
    """Extract a capture group from the leftmost match; return an empty string if there is none."""
    return regexp_extract(text, java_pattern(pattern, ignore_case), group)


def replace_all(text: Column, pattern: str, replacement: str) -> Column:
    """Replace every match of the pattern in the text."""
    return regexp_replace(text, java_pattern(pattern), replacement)


def trim_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return replace_all(text, r"\A\s+|(?<!\s)\s+\z", "")


def shape(text: Column) -> Column:
    """Build a format mask, collapsing runs of digits to '9', letters to 'a' and whitespace to ' '.

    For example, ``$21.4 Million[3]`` becomes ``$9.9 a[9]``.
    """
    for pattern, placeholder in ((r"\d+", "9"), (r"\p{L}+", "a"), (r"\s+", " ")):
        text = replace_all(text, pattern, placeholder)
    return text
