"""Parse free-text columns into typed values."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, regexp_substr, when

from tablewash.functions import cells, free_text
from tablewash.functions.basics import column
from tablewash.functions.epochs import epoch_time
from tablewash.functions.patterns import java_pattern


def extract_key(df: DataFrame, col: str, pattern: str, out: str) -> DataFrame:
    """Extract the first match of ``pattern`` as a join key, or null if there is no match."""
    return df.withColumn(out, regexp_substr(column(col), lit(java_pattern(pattern))))


def flatten_lists(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Convert JSON values to strings, joining an array's strings with single spaces.

    Nulls are preserved. Numbers, booleans and objects have no text to parse and become ``""``.
    """

    def flatten_column(name: str) -> Column:
        value = column(name)
        return when(cells.is_non_null(value), coalesce(cells.text(value), lit("")))

    return df.withColumns({name: flatten_column(name) for name in cols})


def collapse_ranges(
    df: DataFrame, col: str, dashes: str = free_text.HYPHEN
) -> DataFrame:
    """Replace monetary ranges separated by one of ``dashes`` with their upper bound."""
    return df.withColumn(col, free_text.extract_upper_bound(column(col), dashes))


def strip_citations(df: DataFrame, col: str) -> DataFrame:
    """Remove citation markers such as ``[3]`` and the whitespace after them."""
    return df.withColumn(col, free_text.remove_citations(column(col)))


def normalize_money(
    df: DataFrame, col: str, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse the first dollar amount in a text column, into ``out`` or in place."""
    parse_amount = partial(free_text.amount_value, strict=strict)
    return _extract_and_convert(
        df, col, out or col, free_text.first_amount, parse_amount
    )


def normalize_dates(
    df: DataFrame, col: str, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse the first date in a text column, into ``out`` or in place."""
    parse_date = partial(free_text.date_value, strict=strict)
    return _extract_and_convert(df, col, out or col, free_text.first_date, parse_date)


def normalize_duration(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Parse the first duration in a text column as minutes, into ``out`` or in place."""
    return _extract_and_convert(
        df, col, out or col, free_text.first_duration, free_text.duration_value
    )


def to_flag(df: DataFrame, col: str, true_text: str = "True") -> DataFrame:
    """Convert to boolean: true if equal to ``true_text``, false otherwise (including null)."""
    return df.withColumn(col, column(col).eqNullSafe(true_text))


def epoch_to_timestamp(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Convert epoch seconds to a timezone-naive UTC timestamp, into ``out`` or in place."""
    return df.withColumn(out or col, epoch_time(column(col)))


def _extract_and_convert(
    df: DataFrame,
    col: str,
    out: str,
    extract: Callable[[Column], Column],
    convert: Callable[[Column], Column],
) -> DataFrame:
    # Extract the match in a separate projection so the full text is searched only once.
    return df.withColumn(out, extract(column(col))).withColumn(
        out, convert(column(out))
    )
