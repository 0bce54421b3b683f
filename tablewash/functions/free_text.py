"""Extract and parse amounts, dates and durations from free text.

Parsing has two steps: ``first_*`` extracts the leftmost match (an empty string if there is none),
and ``*_value`` converts it. The patterns are deliberately narrow; use ``pattern_coverage``
and ``find_pattern_mismatches`` to see what they miss.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    concat_ws,
    format_string,
    lit,
    raise_error,
    regexp_substr,
    split,
    when,
)

from tablewash.functions.patterns import extract_first_match, replace_all

# Dollar amounts such as "$21.4 million" and "$1,234,567", range separators, and citation markers.
# Possessive quantifiers keep matching linear on long runs of digits or spaces.
AMOUNT_IN_WORDS_PATTERN = r"\$\s*+\d++\.?\d*+\s*+[mb]illi?on"
AMOUNT_IN_DIGITS_PATTERN = r"\$\s*+\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illion)"
HYPHEN = "-"
ANY_DASH = "-—–"
CITATION_PATTERN = r"\[\d+\]\s*"

# Date formats in priority order: "July 11, 1990", "1990-07-11", "July 1990" and "1990".
MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
DATE_PATTERNS = (
    rf"(?:{MONTHS})\s[123]\d,\s\d{{4}}",
    r"\d{4}.[01]\d.[123]\d",
    rf"(?:{MONTHS})\s\d{{4}}",
    r"\d{4}",
)

# Durations: hours with optional minutes, or minutes only.
DURATION_PATTERN = r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m"


def extract_upper_bound(text: Column, dashes: str = HYPHEN) -> Column:
    """Reduce a money range to its upper end: ``$10-12 million`` becomes ``$12 million``.

    A dash before a lower-case letter joins words, as in 're-release', and is left alone.
    """
    range_pattern = rf"\$.*[{dashes}](?![a-z])"
    # Try only each line's first dollar sign: if it fails, so do the rest, and trying all is quadratic.
    return replace_all(text, rf"(?m)^([^$\n]*+){range_pattern}", r"$1\$")


def remove_citations(text: Column) -> Column:
    """Remove citation markers such as ``[3]``, including one level of nesting: ``[1[2]]``."""
    return replace_all(replace_all(text, CITATION_PATTERN, ""), CITATION_PATTERN, "")


def first_amount(text: Column) -> Column:
    """Extract the first dollar amount. Any dollar sign matches; currencies are not converted."""
    return extract_first_match(
        text, f"{AMOUNT_IN_WORDS_PATTERN}|{AMOUNT_IN_DIGITS_PATTERN}", ignore_case=True
    )


def amount_value(found: Column, strict: bool = False) -> Column:
    """Parse a dollar amount. Invalid values like ``$1.234.567`` return null, or raise if ``strict``."""
    number = replace_all(found, r"[^\d.]", "").try_cast("double")
    scale = when(found.rlike("[bB]"), 1e9).when(found.rlike("[mM]"), 1e6).otherwise(1.0)
    return _when_matched(found, number * scale, strict)


def first_date(text: Column) -> Column:
    """Extract the first date. Days below 10 match no pattern, so ``July 4, 1990`` yields ``1990``."""
    return extract_first_match(text, "|".join(DATE_PATTERNS))


def date_value(found: Column, strict: bool = False) -> Column:
    """Parse a date; month and day default to 1. Invalid dates return null, or raise if ``strict``."""
    year = extract_first_match(found, r"\d{4}")
    month = array_position(
        split(lit(MONTHS), r"\|"), extract_first_match(found, MONTHS)
    )
    day = regexp_substr(found, lit(r"\d\d(?=,)"))
    numeric_date = replace_all(found, r"(\d{4}).(\d\d).(\d\d)", "$1-$2-$3")
    iso_date = when(found.rlike(r"\A\d"), numeric_date).otherwise(
        concat_ws("-", year, month, day)
    )
    return _when_matched(found, when(year != "0000", iso_date.try_cast("date")), strict)


def first_duration(text: Column) -> Column:
    """Extract the first duration."""
    # A match can only start at the beginning of a digit run; the lookbehind keeps long runs linear.
    return extract_first_match(text, rf"(?<!\d)(?:{DURATION_PATTERN})")


def duration_value(found: Column) -> Column:
    """Parse a duration into minutes; return 0 if there was no match."""
    hours, minutes, standalone_minutes = (
        concat(lit("0"), extract_first_match(found, DURATION_PATTERN, group)).cast(
            "double"
        )
        for group in (1, 2, 3)
    )
    return hours * 60 + minutes + standalone_minutes


def _when_matched(found: Column, value: Column, strict: bool) -> Column:
    if strict:
        value = coalesce(
            value, raise_error(format_string("cannot interpret '%s'", found))
        )
    return when(found != "", value)
