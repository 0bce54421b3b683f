"""Strict casts from strings.

Spark's built-in casts accept values that a typed file should not contain, such as 'NaN', '1d' or a
bare year. These accept only the standard format, optionally space-padded, and otherwise return null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from tablewash.functions.basics import is_finite

# Accepted string format for each supported type, narrowest type first.
TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?(?:[0-9]++[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def is_castable(text: Column, data_type: str) -> Column:
    """Return whether the text is a valid ``data_type``: a 64-bit integer, finite double or date."""
    value = text.try_cast(data_type)
    in_range = is_finite(value) if data_type == "double" else value.isNotNull()
    return text.rlike(rf"\A *{TYPE_PATTERNS[data_type]} *\z") & in_range


def cast_or_null(text: Column, data_type: str) -> Column:
    """Cast the text to ``data_type``, returning null for invalid values."""
    return when(is_castable(text, data_type), text.try_cast(data_type))
