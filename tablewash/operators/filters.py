"""Row filters for data cleaning and data quality checks, with explicit null handling."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame

from tablewash.functions import cells
from tablewash.functions.basics import column, differs, holds, is_blank
from tablewash.functions.patterns import matches_none


def filter_nulls(df: DataFrame, col: str, keep_nulls: bool = False) -> DataFrame:
    """Return rows where ``col`` is not null, or only the null rows if ``keep_nulls`` is set.

    JSON null in a variant column counts as null.
    """
    value = column(col)
    is_not_null = (
        cells.is_non_null(value)
        if dict(df.dtypes)[col] == "variant"
        else value.isNotNull()
    )
    return df.filter(~is_not_null if keep_nulls else is_not_null)


def drop_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where ``condition`` is true. Rows where it evaluates to null are kept."""
    return df.filter(~holds(condition))


def find_type_mismatches(
    df: DataFrame, col: str, expected: str = "string"
) -> DataFrame:
    """Return rows whose JSON value is neither null nor of the ``expected`` type."""
    return df.filter(~cells.kind(column(col)).isin(expected, "null"))


def find_out_of_domain_rows(df: DataFrame, col: str, allowed: Sequence) -> DataFrame:
    """Return rows where ``col`` is null or not in ``allowed``."""
    return drop_where(df, column(col).isin(*allowed))


def find_pattern_mismatches(
    df: DataFrame, col: str, patterns: Iterable[str]
) -> DataFrame:
    """Return rows where ``col`` is not null and matches none of the patterns, ignoring case."""
    return df.filter(matches_none(column(col), patterns))


def find_column_mismatches(df: DataFrame, left: str, right: str) -> DataFrame:
    """Return rows where two columns differ. A null on either or both sides is a mismatch."""
    return df.filter(differs(column(left), column(right)))


def find_blank_rows(df: DataFrame, col: str) -> DataFrame:
    """Return rows where ``col`` is null or an empty string."""
    return df.filter(is_blank(column(col)))
