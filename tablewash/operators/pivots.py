"""Grouped counts in long or wide (pivoted) format."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when

from tablewash.errors import TooManyColumnsError
from tablewash.functions.basics import column, quoted

# Up to this many columns, conditional aggregation is cheaper than a pivot's second shuffle.
_LOW_CARDINALITY_THRESHOLD = 32


def group_count(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Count the non-null values of ``cols`` per key, as ``n_<column>``.

    Rows with a null or NaN key are excluded.
    """
    key_names = [quoted(key) for key in keys]
    counts = [count(column(name)).alias(f"n_{name}") for name in cols]
    return df.dropna(subset=key_names).groupBy(*key_names).agg(*counts)


def pivot_sums(
    df: DataFrame,
    index: str,
    col: str,
    weight: Column,
    aliases: Mapping[object, str],
    total: str | None = None,
) -> DataFrame:
    """Pivot to one row per ``index`` and one column per value in ``aliases``, summing ``weight``.

    Cells with no matching rows are null. ``total`` names an extra column that counts all rows.
    """
    grouped = df.groupBy(quoted(index))
    pivot_col = column(col)
    agg_exprs = (
        F.sum(when(pivot_col == v, weight)).alias(name) for v, name in aliases.items()
    )
    if total:
        return grouped.agg(*agg_exprs, count("*").alias(total))
    if not aliases:
        return df.select(quoted(index)).distinct()
    if len(aliases) > _LOW_CARDINALITY_THRESHOLD:
        pivoted = grouped.pivot(quoted(col), list(aliases)).agg(F.sum(weight))
        return pivoted.toDF(index, *aliases.values())
    return grouped.agg(*agg_exprs)


def pivot_counts(
    df: DataFrame,
    index: str,
    col: str,
    value_col: str,
    aliases: Mapping[object, str] | None = None,
    total: str | None = None,
) -> DataFrame:
    """Pivot on ``col``, counting the non-null values of ``value_col`` per ``index``.

    ``aliases`` maps pivot values to column names. By default, every distinct value gets a column,
    in ascending order. Rows with a null key are excluded, and cells with no matching rows are null.
    If ``total`` is set, all rows are kept and a column of that name counts the rows per ``index``.
    """
    non_null_df = df.dropna(subset=[quoted(index), quoted(col)])
    if aliases is None:
        aliases = {
            value: f"{col}_{_format_pivot_value(value)}"
            for value in collect_distinct_values(non_null_df, col)
        }
    weight = column(value_col).isNotNull().cast("bigint")
    return pivot_sums(df if total else non_null_df, index, col, weight, aliases, total)


def collect_distinct_values(
    df: DataFrame, col: str, max_values: int | None = None
) -> list:
    """Collect a column's distinct values, ascending. Raise if there are over ``max_values``."""
    values = df.select(column(col)).distinct().orderBy(column(col))
    rows = values.collect() if max_values is None else values.take(max_values + 1)
    if max_values is not None and len(rows) > max_values:
        raise TooManyColumnsError(
            f"{col} has over {max_values} values; use group_count"
        )
    return [value for (value,) in rows]


def _format_pivot_value(value: object) -> str:
    return (
        np.format_float_positional(value, trim="0")
        if isinstance(value, float)
        else str(value)
    )
