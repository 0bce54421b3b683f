"""Deduplicate to one row per key using an explicit ordering.

These operators use aggregations rather than windows to handle skew: map-side partial aggregation
reduces a hot key to one row per task before the shuffle. Null keys form one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablewash.functions.basics import quoted


def dedupe_keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, ordered by ``order`` ascending with nulls first."""
    return _select_row_per_key(df, keys, order, "min")


def dedupe_keep_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the last row per key, ordered by ``order`` ascending with nulls first."""
    return _select_row_per_key(df, keys, order, "max")


def sum_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    return df.groupBy(*map(quoted, keys)).agg(
        *(expr(f"sum({name}) AS {name}") for name in value_cols)
    )


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    # Aggregate each column separately, rather than the whole row, so Spark can prune unused ones.
    sort_key = f"struct({', '.join(map(quoted, order))})"
    value_cols = [quoted(name) for name in df.columns if name not in (*keys, *order)]
    agg_exprs = [f"{agg_func}_by({name}, {sort_key}) AS {name}" for name in value_cols]
    agg_exprs += [
        f"{agg_func}({sort_key}).{name} AS {name}" for name in map(quoted, order)
    ]
    deduped = df.groupBy(*map(quoted, keys)).agg(*map(expr, agg_exprs))
    return deduped.selectExpr(*map(quoted, df.columns))
