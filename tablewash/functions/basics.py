"""Shared helpers for building column expressions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit, transform


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with exactly this name; a dot does not select a nested field."""
    return expr(quoted(name))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it.

    Spark's subexpression elimination does not apply inside conditional branches, which is where
    the parsers repeat expressions.
    """
    return transform(array(value), func)[0]


def all_true(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; return true if there are none."""
    return reduce(lambda left, right: left & right, list(conditions) or [lit(True)])


def any_true(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; return false if there are none."""
    return reduce(lambda left, right: left | right, list(conditions) or [lit(False)])


def holds(condition: Column) -> Column:
    """Treat a null condition as false, so that negating the result keeps the null rows."""
    return condition.eqNullSafe(True)


def differs(left: Column, right: Column) -> Column:
    """Return true if the values differ or either is null."""
    return ~holds(left == right)


def is_blank(text: Column) -> Column:
    """Return true for null or empty strings. Input is not trimmed, so a space is not blank."""
    return text.isNull() | (text == "")


def is_finite(number: Column) -> Column:
    """Return whether the number is neither NaN nor infinite, or null for null input."""
    return F.abs(number) < math.inf
